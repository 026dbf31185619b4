"""Text corpus preprocessing for language-model training. Nothing else in tickflow depends on this.

Operators take DataFrames and read only their documented columns, so extra columns never affect
them, regardless of name. Null text is treated as an empty string, and empty input produces an
empty result. `queries` applies each operator to the tables in a data folder.
"""
