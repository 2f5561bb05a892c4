"""cinesync: keep nested, search-ready film documents in step with a relational catalogue.

The library turns five normalised catalogue tables (films, genres, people and the two
link tables) into one nested document per film, finds the films touched by changes since
saved high-water marks, rebuilds and upserts their documents in batch or with Structured
Streaming, migrates raw dumps into the typed catalogue, validates the catalogue and the
exported document store, and analyses the document text for search.

Every job is a DataFrame plan: Spark partitions, shuffles and optimises the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
