"""Preparing text, web pages, chats and vectors for training language models.

Each module holds one operator that works on any DataFrame of the right shape;
``jobs`` applies them to the tables of a folder.
"""
