"""marquee: load, normalise, validate, publish and search a catalogue of titles on Spark.

The library turns flat catalogue exports, whose list-valued text columns hold comma
separated names, into an entity table, one dimension and one bridge table per list
column, checks keys, required values, references and types, publishes all tables
together as a snapshot, and answers case- and accent-insensitive title searches that
return each title with its related lists.

Every step is a function from DataFrames to DataFrames built from Spark's own
operators, so Catalyst plans it and the work stays on the executors.
"""

from marquee.spec import CatalogSpec, ListColumn, TITLE_CATALOG

__all__ = ["CatalogSpec", "ListColumn", "TITLE_CATALOG"]
