"""Preparation of text corpora for language-model training: cleaning, de-duplication, tokenising and packing.

Each module holds one operator with a DataFrame interface; ``pricebook.llm.jobs``
binds the operators to a folder of input tables.
"""
