"""lexisense: lexicon-based sentiment analysis of large text tables on Spark.

The library loads rated reviews and labelled texts, trains a word lexicon
(per word, its occurrences in positive and in negative texts), collects
discussion comments for analysis jobs, and gives every job a verdict from the
words of its messages. Everything is a DataFrame plan: one run scores all jobs.

Layout:

- ``functions``: column expressions (the standard tokenizer, verdicts, ids).
- ``sources``: table schemas and readers, JSON and CSV line parsing, JDBC.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: jobs over a folder of tables, one function per report or load.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
