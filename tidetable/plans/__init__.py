"""The jobs, by the data that they work on.

A job is a function of a session and a source that returns its result as a DataFrame. One that
writes outputs also takes an ``output`` folder, and a stream job also takes ``StreamOptions``.
"""
