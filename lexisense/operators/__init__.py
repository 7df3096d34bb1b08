"""DataFrame -> DataFrame building blocks: lexicon, scoring, jobs, comments,
threads, reply graphs, skew-safe ranking, sketches and the learned classifier."""
