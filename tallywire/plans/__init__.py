"""Batch jobs, organized into one package per domain.

Each package contains modules with DataFrame transforms and jobs that take storage paths, a
``queries`` module that runs them on a directory of input tables, and ``.sql`` files with the
equivalent SQL queries.
"""
