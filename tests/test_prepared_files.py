"""How the cleaned and split songs are stored."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from genrecast.plans.training import prepare


def test_prepared_songs_are_packed_with_zstandard(spark, sf_small, tmp_path):
    prepare(spark, f"{sf_small}/songs.parquet", f"{tmp_path}/songs")
    files = glob.glob(f"{tmp_path}/songs/is_train=*/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
