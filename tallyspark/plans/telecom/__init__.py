"""Call rating and its reports."""
