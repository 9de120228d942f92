"""Pooled MLlib trees: range, skill over the mean, importance, and empty input."""

import datetime as dt
import os

import pytest

from panelcast.operators.features import model_rows
from panelcast.plans import models


def test_an_unknown_entity_is_named_in_the_error(spark, data_dir):
    with pytest.raises(ValueError, match="Nowhere"):
        models.target_tree_forecast(spark, os.path.join(data_dir, "sf0.001"), entity="Nowhere")
