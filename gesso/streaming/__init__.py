"""Structured Streaming versions of the incremental jobs.

Each job reads a folder that files keep arriving in, keeps its progress and
state in a checkpoint folder on shared storage, and writes idempotently per
micro-batch, so a restart at any batch boundary neither loses nor repeats
work. ``trigger_once=True`` processes what is there and stops, for
scheduled runs; otherwise the query keeps running.
"""

from gesso.streaming.common import STATE_STORE_CONF

__all__ = ["STATE_STORE_CONF"]
