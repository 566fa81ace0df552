"""Training over thousands of passes must keep per-pass overhead low and avoid redundant passes."""

import gc
import pickle

import numpy as np
import pytest
from shelfcast.models.batches import pickle_once


def test_worker_gc_freezes_only_objects_created_before_first_pass():
    def is_scanned_by_gc(value: object) -> bool:
        return any(obj is value for obj in gc.get_objects())

    existing_objects = [[] for _ in range(50_000)]
    task = pickle_once(abs)
    try:
        assert task(-1) == 1
        new_object = []
        assert task(-2) == 2
        assert not is_scanned_by_gc(existing_objects)
        assert is_scanned_by_gc(new_object)
    finally:
        gc.unfreeze()
