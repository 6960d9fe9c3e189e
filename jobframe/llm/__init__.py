"""Preparation of text corpora for language-model training.

One module per operator, each taking and returning DataFrames:
``license_scan``, ``packing``, ``quality``, ``token_files``, ``secret_scan``,
``exact_dedup``, ``mixing``, ``sharding``, ``simhash`` and ``language``.
``queries`` applies them to a folder of tables.
"""
