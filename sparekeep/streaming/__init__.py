"""Structured Streaming jobs that update tables incrementally as files arrive.

Records can arrive months late and must still be counted, so no job uses a watermark. Unbounded
state is kept in the output tables instead of the state store, and every table records its last
committed batch, which gives each job exactly-once semantics across restarts.

A batch writes only the keys it changes, so read an incrementally maintained table through its
`..._table` function, which merges those writes on read.
"""
