"""Streaming, upsert and level-ranking jobs against their reference SQL over the whole tables."""

import pytest
from compare import assert_same

from pledgeworks.plans import modelling, modelling_sql


def test_rank_levels(spark, sf_dir):
    assert_same(modelling.rank_levels(spark, sf_dir), modelling_sql.RANK_LEVELS_SQL, sf_dir,
                ["column_name", "level"])
