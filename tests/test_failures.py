"""Failure cases: malformed JSON, empty inputs, existing outputs (all input made up)."""

from __future__ import annotations

import json
import os

import pytest
from starmart.plans import loads
from starmart.schemas import PLAY_LOG, SONG_RECORD


def test_existing_output_folder_is_refused(spark, scratch):
    events = spark.createDataFrame([], PLAY_LOG)
    records = spark.createDataFrame([], SONG_RECORD)
    out = os.path.join(scratch, "star")
    os.makedirs(os.path.join(out, "songs"))
    with pytest.raises(Exception, match="already exists"):
        loads.keyed_star_load(events, records, out)
