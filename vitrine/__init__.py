"""vitrine: product search and personalisation as Spark jobs.

The package turns a scraped product catalog into searchable text, embeds it,
keeps a vector index in step with its source table, finds the nearest products
for one query or a whole table or stream of them, builds shopper personas from
profiles, chats and reviews, and writes a personalised description per hit.

Layout:

- ``sources``   declared table schemas, readers, sinks and a versioned store
- ``functions`` column expressions: search text, prompts, the hashed embedder
                and the pluggable chat-model interface
- ``operators`` DataFrame-in, DataFrame-out building blocks
- ``streaming`` Structured Streaming jobs over file feeds
- ``plans``     one job per query, each taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
