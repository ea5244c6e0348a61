from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(set_conf) -> None:
    set_conf({"spark.sql.shuffle.partitions": "3"})
