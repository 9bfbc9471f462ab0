"""Preparing web text and chats as training data: every operator takes and returns DataFrames.

The modules import nothing of each other but the small helpers in ``texts`` and ``components``;
``jobs`` applies each operator to the tables of a data folder.
"""
