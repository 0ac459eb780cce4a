"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_FOOTER_READS = 32


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder that match a glob pattern."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, _get_hadoop_fs_class(spark, "GlobFilter")(pattern))
    )


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files, including zero-byte files, without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def literal_path(address: str) -> str:
    """Percent-decode a file URI and escape its glob characters so Spark readers treat it as a literal path."""
    return "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(address)
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_layouts(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[set[str], list[str]]]:
    """Group Parquet files by footer schema, returning the column names and file URIs for each schema."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema_only = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = _get_hadoop_fs_class(spark, "Path")

    def read_schema(file: str):
        return (
            reader.readFooter(hadoop_conf, path_class(unquote(file)), schema_only)
            .getFileMetaData()
            .getSchema()
        )

    layouts = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, schema in zip(files, pool.map(read_schema, files), strict=True):
            if (schema_text := schema.toString()) not in layouts:
                layouts[schema_text] = {
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                }, []
            layouts[schema_text][1].append(file)
    return list(layouts.values())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if the target exists or the rename fails."""
    fs, source = _locate(spark, path)
    _, target = _locate(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid4().hex}.unfinished"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for tools that do not know the cluster's default file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path for the catalog, which resolves relative paths against its own directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only the subfolder is deleted when the application exits."""
    folder = f"{parent}/deskmill-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a folder created by ``make_temporary_folder`` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _locate(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
