"""Reporting queries.  Each public function takes DataFrames and returns a lazy DataFrame;
the ``*_from`` helpers read the landing tables from a data folder first."""
