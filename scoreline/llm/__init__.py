"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or conversations, as
DataFrame -> DataFrame functions, and a ready-made job that applies it to the
tables of a data folder.
"""
