"""Catalog, orders, ledgers, settlement and integrity checks of the online shop."""
