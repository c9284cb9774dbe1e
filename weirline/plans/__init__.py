"""Ready-made queries. Each takes a session and the folder that holds the input tables.

A plan only binds tables and settings to the library's operators and jobs. Plans that write
return what they read back. They work in a new scratch folder unless they are given a ``folder``,
in which their tables and checkpoints last and a later call carries on.

The ``sql`` package states, for DuckDB, what the plans return.
"""
