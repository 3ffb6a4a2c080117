"""Operators that prepare a text corpus for training a language model. Nothing else in strata imports them.

An operator either *adds* columns to each input row or returns a narrow DataFrame with one row per input row.
An added column replaces any input column of the same name (case-insensitive); all others pass through unchanged.
"""
