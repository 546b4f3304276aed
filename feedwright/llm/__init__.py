"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and keeps its own general
interface; :mod:`feedwright.llm.queries` applies them to a folder of tables.
"""
