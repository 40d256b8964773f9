"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames with an identifier and a text column:

* ``exact_duplicates`` - equal texts, found by a content sort.
* ``near_duplicates``  - SimHash fingerprints linked by bit distance.
* ``minhash``          - word shingle sets linked by similarity, found through MinHash signatures.
* ``language``         - language identification with hyperdimensional letter profiles.
* ``toxicity``         - toxic spans tagged by a linear-chain conditional random field.
* ``secrets``          - credentials found by patterns and by learned automata.
* ``token_files``      - token ids written as framed binary records with an offset index.
* ``segmentation``     - sampled subword segmentations without replacement.
* ``main_text``        - article text of web pages by minimum-cut labelling.
* ``digests``          - quartile digests that compare whole texts.
* ``mixing``           - copies per document that bring each source to its share of the words.
* ``filter_audit``     - what filters remove in every order, and their fair shares.
* ``infill``           - texts rearranged so that a model learns to fill gaps.

``queries`` applies them to a folder of tables.
"""
