"""Row-level security and column masking for the gold tables.

Policies are enforced only by the read functions. They don't prevent direct file access, so readers
must be denied access to the underlying storage.
"""
