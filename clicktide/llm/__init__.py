"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it to the
``documents``, ``pages`` or ``conversations`` table of a folder:

* ``mixing`` - repeat documents so that sources meet target weights
* ``privacy`` - find personal data by voting labelers
* ``toxicity`` - score toxic language with a weighted lexicon
* ``simhash`` - document fingerprints and search by Hamming distance
* ``tokenfiles`` - flat binary token files with document offsets
* ``chat`` - render conversations with loss masks
* ``pieces`` - SentencePiece encoding and decoding
* ``warc`` - write and read web archives
* ``neardup`` - near-duplicate documents by an LSH forest
* ``quality`` - quality rules and a boosted-tree filter
* ``merkle`` - a Merkle manifest of a dataset, with a witness for each row
* ``exactdup`` - exact duplicates by sorting contents
* ``alignment`` - how the tokens of two tokenizers correspond
"""
