"""Cataloguing pipeline steps, implemented as DataFrame transformations.

`judging` determines which stages each package passes, `ledger` allocates URIs and numbers, and
`agents` resolves or creates agents. Records, write-backs and messages are all derived from the
ledger and the resolved agents; `run` writes them in an order that lets an interrupted run resume.
"""
