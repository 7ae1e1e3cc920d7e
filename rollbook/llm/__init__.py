"""Operators that prepare a text corpus for training a language model.

All operators follow the same conventions. Null text is treated as empty. Ids are integers, and null
ids sort last wherever order matters. Unused columns are ignored or passed through, and an output
column overwrites any input column with the same name.
"""
