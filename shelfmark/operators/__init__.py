"""Reusable DataFrame transformations.

A catalog table has a unique ``row_id`` that defines its row order. Many results depend on that order: it selects
the seed book for a title query, breaks ties between scores and determines which rows count as "first".
"""
