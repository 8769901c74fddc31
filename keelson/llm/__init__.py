"""Operators for preparing training text: filtering, de-duplication, mixing,
archives and tokenization. Each module holds one operator; ``jobs`` applies
them to the named tables of a folder."""
