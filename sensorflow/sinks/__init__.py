"""Writers for the external targets: labelled outputs, message topics, relational
tables, key-value hashes and search indexes.

Every writer first reduces the data to what the target needs (one row per key
for upserts) and then writes in bulk from the executors; the driver only runs
the few statements that merge a staged table.  All of them are idempotent
for the same input except the topic writer, which is at-least-once.
"""
