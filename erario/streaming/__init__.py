"""Structured Streaming jobs that incrementally update lake tables as files arrive.

Documents can arrive years late and must never be dropped, so a watermark could never evict
state. State is therefore stored in lake tables instead of the executors' state store.
"""
