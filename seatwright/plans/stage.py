"""A thread-safe cached property for pipeline stages that run Spark jobs."""

from __future__ import annotations

from functools import cached_property
from threading import Lock


class stage(cached_property):
    """Lazily evaluated property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
