"""Salary models: an exactly learnable fixture and the laws every model must keep."""

from __future__ import annotations

import math

import numpy as np
import pytest
from py4j.java_gateway import GatewayClient
from jobframe.operators import features
from jobframe.operators.curate import curate


def learnable(spark):
    rows = []
    for i in range(400):
        words = ["job"] + (["python"] if i % 2 else []) + (["senior"] if i % 3 == 0 else [])
        pay = 80000.0 + (20000.0 if i % 2 else 0.0) + (40000.0 if i % 3 == 0 else 0.0)
        rows.append((i, " ".join(words), pay))
    return spark.createDataFrame(rows, "posting_id bigint, description string, avg_salary_yearly double")


def test_large_vocabulary_is_handed_over_at_once(spark, monkeypatch):
    calls = []
    send = GatewayClient.send_command
    monkeypatch.setattr(GatewayClient, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    terms = ["", *(f"word{i}" for i in range(2000)), "é\u00a0x"]
    model = features.vectorizer(terms)
    assert len(calls) < 200
    assert model.vocabulary == terms
    row = spark.createDataFrame([(["word3", "", "word3", "new", terms[-1]],)], "tokens array<string>")
    assert model.transform(row).select(features.term_indices()).first()[0] == [0, 4, 2001]
