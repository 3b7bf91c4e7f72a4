"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames; :mod:`quotelake.llm.queries`
applies them to a folder of corpus tables. A *word* here is a run of bytes
other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), which is what
``bytes.split()`` yields on UTF-8 text.

Operators read the columns they are told to and no others, so further
columns, whatever their names, neither disturb them nor appear in their
results. A null id sorts after every other id.
"""
