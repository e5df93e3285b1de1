"""DataFrame -> DataFrame operators shared by batch and streaming jobs.

Operators never collect; each is a declarative plan that Catalyst optimises.
"""
