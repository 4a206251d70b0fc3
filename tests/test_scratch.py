"""Test that scratch tables are deleted as soon as they are no longer needed, and that cleanup cannot delete other tables."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from starloom.scratch import pin, release, temporary_pins


def first_input_file(df):
    return Path(unquote(urlparse(df.inputFiles()[0]).path))


def test_temporary_pins_are_deleted_on_exit_unless_kept(spark):
    long_lived_df = pin(spark.range(3), "lasting")
    with temporary_pins(spark):
        with temporary_pins(spark) as keep:
            intermediate_file = first_input_file(pin(long_lived_df, "step"))
            result_file = first_input_file(keep(pin(long_lived_df, "result")))
        assert result_file.exists() and not intermediate_file.exists()
    assert not result_file.exists() and long_lived_df.count() == 3


def test_only_pinned_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    pinned_df = pin(source_df, "copy")
    release(pinned_df)
    with pytest.raises(KeyError):
        release(source_df)
    assert (
        first_input_file(source_df).exists()
        and not first_input_file(pinned_df).exists()
    )
