"""Operators that prepare text corpora for training language models.

token_counts      unigram token counts, computed once per shared word prefix
toxicity          toxicity scoring of text normalised by `deobfuscation`
packing           fixed-length token sequence packing with document boundaries
decontamination   benchmark passage detection and removal
neighbours        approximate nearest neighbour search on pruned graphs
personal_data     PII detection and redaction
simhash           near-duplicate clustering, keeping one document per cluster
secret_scan       credential detection and structural validation of keys
transcripts       speaker role parsing and canonical formatting of raw chat transcripts
warc              web archives with one gzip member per record and an offset index
queries           named queries that apply each operator to the tables in a data directory

Nothing else in the library imports this subpackage.
"""
