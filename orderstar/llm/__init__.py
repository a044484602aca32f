"""Operators that turn a raw document corpus into training data.

Every module holds one operator with its own general interface; ``queries``
applies each of them to the tables of one folder.
"""
