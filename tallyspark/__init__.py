"""Spark-native analytics for call rating and an online shop.

Every public function takes and returns DataFrames; nothing is collected to the
driver except scalars that size a plan (row bounds, longest code length).
"""

__version__ = "0.1.0"
