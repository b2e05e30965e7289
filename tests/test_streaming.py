from feedlake.operators import bronze
from feedlake.streaming.jobs import stream_to_bronze


def rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stream_restart_and_replay_change_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path / "stream")
    first = rows(stream_to_bronze(spark, sf001, "hn_landing", folder, with_rejects=True))
    # A restart from the same checkpoint finds no new files and adds nothing.
    again = rows(stream_to_bronze(spark, sf001, "hn_landing", folder, with_rejects=True))
    assert first == again
    # The streamed Bronze equals the batch append of the whole table.
    batch_path = str(tmp_path / "batch")
    from feedlake.sources.tables import read_table

    landing = read_table(spark, sf001, "hn_landing")
    bronze.append_bronze(landing, batch_path)
    assert rows(bronze.read_bronze(spark, batch_path)) == first
    # Replaying the same envelopes through the sink is a no-op.
    assert bronze.append_bronze(landing, f"{folder}/bronze").inserted == 0


def test_landing_folder_streams_in_several_batches(spark, sf001, tmp_path):
    from feedlake.sources.tables import read_table

    landing = read_table(spark, sf001, "hn_landing")
    landing.repartition(4).write.parquet(str(tmp_path / "in" / "hn_landing.parquet"))
    folder = str(tmp_path / "stream")
    streamed = stream_to_bronze(spark, str(tmp_path / "in"), "hn_landing", folder, True, files_per_trigger=1)
    bronze.append_bronze(landing, str(tmp_path / "batch"))
    assert len(list((tmp_path / "stream" / "_checkpoint" / "commits").glob("[0-9]*"))) >= 3
    keys = ["endpoint", "source_item_id", "batch_id"]
    assert rows(streamed.select(keys)) == rows(bronze.read_bronze(spark, str(tmp_path / "batch")).select(keys))
