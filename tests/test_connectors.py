"""Topic connectors: the options a Kafka read is built with, and the file stand-in for a topic."""
from tradewind.sources.tables import read_records


class RecordingReader:
    """Stands in for ``spark.readStream``/``spark.read``: records the format and options it is given."""

    def __init__(self):
        self.fmt = None
        self.options = {}

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self


class RecordingSession:
    def __init__(self):
        self.readStream = RecordingReader()
        self.read = RecordingReader()


def test_stream_read_subscribes_from_the_earliest_offset():
    session = RecordingSession()
    reader = read_records(session, ["b1:9092", "b2:9092"], "market-trades", max_offsets_per_trigger=50_000, min_partitions=64)
    assert reader is session.readStream and reader.fmt == "kafka"
    assert reader.options == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "market-trades",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000",
        "minPartitions": "64",
    }


def test_batch_read_takes_no_trigger_bound():
    session = RecordingSession()
    reader = read_records(session, "b1:9092", "market-trades", streaming=False, max_offsets_per_trigger=10)
    assert reader is session.read
    assert "maxOffsetsPerTrigger" not in reader.options
