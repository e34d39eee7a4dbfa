"""Tests for reading directories of mixed-type SequenceFiles. All test data is synthetic."""

import random
from contextlib import closing

import pytest

from pairstats.sources.sequence_files import read_headers, read_sequence_records
from tests.support import assert_same_rows, get_physical_plan, write_lines


def write_sequence_file(
    spark, path, key_type, value_type, records, compression="NONE", codec="Default"
):
    """Write a SequenceFile with the Hadoop writer, using a 500-byte compression block size."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
    conf.setInt("io.seqfile.compress.blocksize", 500)
    compressor = getattr(hadoop.io.compress, f"{codec}Codec")()
    compressor.setConf(conf)

    def create_writable(class_name, *args):
        writable_class = getattr(hadoop.io, class_name)
        return (
            writable_class.get()
            if class_name == "NullWritable"
            else writable_class(*args)
        )

    hadoop_path = hadoop.fs.Path(str(path))
    sequence_file = hadoop.io.SequenceFile
    classes = (
        create_writable(class_name).getClass() for class_name in (key_type, value_type)
    )
    options = (*classes, sequence_file.CompressionType.valueOf(compression), compressor)
    writer = sequence_file.createWriter(
        hadoop_path.getFileSystem(conf), conf, hadoop_path, *options
    )
    with closing(writer):
        for key, value in records:
            writer.append(
                create_writable(key_type, key), create_writable(value_type, value)
            )


def test_each_file_is_decoded_using_its_header(spark, tmp_path):
    file_specs = {
        "a": ("LongWritable", "Text", [(1, "a b\t1999\t1")]),
        "b": ("LongWritable", "BytesWritable", [(2, "c ד\t1999\t2".encode())], "BLOCK"),
        "c, [old] {1}": ("BytesWritable", "Text", [(b"k", "63 20 64")], "RECORD"),
        "1999/d": (
            "NullWritable",
            "BytesWritable",
            [(None, b"\xff"), (None, b"")],
            "BLOCK",
            "Lz4",
        ),
        "map/data": ("Text", "IntWritable", [("e f", 1999)], "BLOCK", "Snappy"),
        "map/index": ("Text", "LongWritable", [("e f", 128)]),
        "no records": ("Text", "Text", []),
    }
    for name, spec in file_specs.items():
        write_sequence_file(spark, tmp_path / name, *spec)
    write_lines(tmp_path / "empty", [])
    write_lines(tmp_path / "_SUCCESS", ["no SequenceFile"])

    expected = [
        ("1", "a b\t1999\t1"),
        ("2", "c ד\t1999\t2"),
        ("k", "63 20 64"),
        ("e f", "1999"),
    ]
    expected += [(None, "�"), (None, "")]
    assert_same_rows(read_sequence_records(spark, str(tmp_path)), expected)
    values_df = read_sequence_records(spark, f"{tmp_path}/*", with_keys=False)
    plan = get_physical_plan(values_df)
    assert plan.count(") SerializeFromObject") == 2 and "Python" not in plan
    assert_same_rows(values_df, [(None, value) for _, value in expected])
    header = read_headers(spark, str(tmp_path))[f"file:{tmp_path}/b"]
    assert [name.split(".")[-1] for name in header] == [
        "LongWritable",
        "BytesWritable",
        "BLOCK",
    ]


def test_block_compressed_file_is_split_without_data_loss(spark, tmp_path):
    rng = random.Random(1)
    records = [(i, f"{rng.randbytes(2000).hex()} x\t1999\t1") for i in range(200)]
    write_sequence_file(
        spark, tmp_path / "data", "LongWritable", "Text", records, "BLOCK"
    )
    actual_df = read_sequence_records(spark, str(tmp_path)).selectExpr(
        "*", "spark_partition_id()"
    )
    rows = actual_df.collect()
    assert len({row[2] for row in rows}) > 1
    assert_same_rows(
        [row[:2] for row in rows], [(str(key), value) for key, value in records]
    )


@pytest.mark.parametrize("content", ["a b\t1999\t1", "SEQ\x06"])
def test_invalid_sequence_file_raises_error_with_filename(spark, tmp_path, content):
    write_sequence_file(
        spark, tmp_path / "good", "Text", "Text", [("", "a b\t1999\t1")]
    )
    write_lines(tmp_path / "notes.txt", [content])
    with pytest.raises(ValueError, match="notes.txt"):
        read_sequence_records(spark, str(tmp_path))


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert read_sequence_records(spark, str(tmp_path)).collect() == []
