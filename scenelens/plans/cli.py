"""Command line for the jobs that store results.

    python -m scenelens.plans.cli import-archives  --tables DIR --out DIR
    python -m scenelens.plans.cli import-archives  --files DIR --out DIR
    python -m scenelens.plans.cli extract-features --tables DIR --out DIR
    python -m scenelens.plans.cli build-training-set --tables DIR --out DIR
    python -m scenelens.plans.cli train-compare    --tables DIR --out DIR
    python -m scenelens.plans.cli extract-photos   --tables DIR --out DIR --files DIR --network FILE
    python -m scenelens.plans.cli classify-photos  --out DIR --files DIR --network FILE --model DIR
    python -m scenelens.plans.cli classify-stills  --tables DIR --out DIR --files DIR --network FILE --model DIR [--once]
    python -m scenelens.plans.cli ingest-frames    --tables DIR --out DIR [--frames DIR] [--once]
    python -m scenelens.plans.cli compact-frames   --out DIR --before DATE
    python -m scenelens.plans.cli classify-frames  --tables DIR --out DIR --model DIR [--frames DIR] [--once]

`--tables` is the folder holding the input Parquet tables, `--out` the
(shared) folder the job writes below. `import-archives` reads the archive
table, or the `.npz` files below `--files`. `compact-frames` merges the small
files that `ingest-frames` leaves below the same `--out`; stop the stream
meanwhile. Photo commands read JPEG and PNG
files below `--files` and embed them with the ONNX network in `--network`;
`extract-photos` also saves a classifier in `OUT/classifier`, which the
others take as `--model`. Stream commands read frame files
from `--frames` (default: the frame table in `--tables`) and run until
stopped, or until caught up with `--once`; their checkpoints live in
`--out`, so a restarted command resumes where it stopped. Submit with
spark-submit or run with a local Spark installation.
"""

from __future__ import annotations

import argparse
import datetime
import posixpath

from pyspark.sql import SparkSession


def _import_archives(spark: SparkSession, args) -> None:
    from scenelens.plans.archive_reports import _archives, feature_table_path, import_archive_folder, import_archives

    if args.files:
        stored = import_archive_folder(spark, args.files, args.out)
    else:
        stored = import_archives(spark, _archives(spark, args.tables), args.out)
    print(f"feature table: {stored.count()} vectors in {feature_table_path(args.out)}")


def _compact_frames(spark: SparkSession, args) -> None:
    from scenelens.streaming.sinks import compact_dates

    compact_dates(spark, posixpath.join(args.out, "frames"), datetime.date.fromisoformat(args.before))


def _extract_features(spark: SparkSession, tables: str, out: str) -> None:
    from scenelens.plans.image_reports import extract_features

    stored = extract_features(spark, tables, out)
    print(f"image features: {stored.count()} images in {posixpath.join(out, 'features')}")


def _build_training_set(spark: SparkSession, tables: str, out: str) -> None:
    from scenelens.plans.curation_reports import store_training_set
    from scenelens.sources.tables import read_table

    stored = store_training_set(read_table(spark, tables, "image_files"), read_table(spark, tables, "class_folders"), out)
    print(f"training set: {stored.count()} pictures in {posixpath.join(out, 'pictures')}")


def _train_compare(spark: SparkSession, tables: str, out: str) -> None:
    from scenelens.plans.model_reports import train_compare_from_archives

    train_compare_from_archives(spark, tables, out).show(truncate=False)


def _frame_stream(spark: SparkSession, args):
    from scenelens.sources.tables import SCHEMAS
    from scenelens.streaming.sinks import read_table_stream

    if args.frames:
        return read_table_stream(spark, args.frames, "*.parquet", schema=SCHEMAS["video_frames"])
    return read_table_stream(spark, args.tables, "video_frames")


def _ingest_frames(spark: SparkSession, args) -> None:
    from scenelens.sources.tables import read_table
    from scenelens.streaming.frames import ingest_frames

    query = ingest_frames(
        _frame_stream(spark, args), read_table(spark, args.tables, "video_sources"),
        args.out, posixpath.join(args.out, "checkpoint"), once=args.once,
    )
    if not args.once:
        query.awaitTermination()


def _classify_frames(spark: SparkSession, args) -> None:
    from scenelens.streaming.frames import classify_stream

    query = classify_stream(
        _frame_stream(spark, args), args.model, posixpath.join(args.out, "predictions"),
        posixpath.join(args.out, "checkpoint"), once=args.once,
    )
    if not args.once:
        query.awaitTermination()


def _network(args):
    from scenelens.operators.embedding import OnnxModel

    with open(args.network, "rb") as network:
        return OnnxModel(network.read())


def _extract_photos(spark: SparkSession, args) -> None:
    from scenelens.plans.photo_reports import save_photo_classifier, store_photo_features
    from scenelens.sources.tables import read_table

    folders = read_table(spark, args.tables, "class_folders")
    stored = store_photo_features(spark, args.files, folders, _network(args), posixpath.join(args.out, "features"))
    save_photo_classifier(stored, posixpath.join(args.out, "classifier"))


def _classify_photos(spark: SparkSession, args) -> None:
    from scenelens.plans.photo_reports import classify_photos

    classify_photos(spark, args.files, _network(args), args.model, args.out)


def _classify_stills(spark: SparkSession, args) -> None:
    from scenelens.plans.photo_reports import classify_stills
    from scenelens.sources.tables import read_table

    sources = read_table(spark, args.tables, "video_sources")
    query = classify_stills(spark, args.files, sources, _network(args), args.model, args.out, once=args.once)
    if not args.once:
        query.awaitTermination()


COMMANDS = {
    "extract-features": _extract_features,
    "build-training-set": _build_training_set,
    "train-compare": _train_compare,
}
# Commands that take further options, with the ones they need.
OPTION_COMMANDS = {
    "import-archives": (_import_archives, ("tables|files",)),
    "compact-frames": (_compact_frames, ("before",)),
    "extract-photos": (_extract_photos, ("tables", "files", "network")),
    "classify-photos": (_classify_photos, ("files", "network", "model")),
    "classify-stills": (_classify_stills, ("tables", "files", "network", "model")),
    "ingest-frames": (_ingest_frames, ("tables",)),
    "classify-frames": (_classify_frames, ("tables", "model")),
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="scenelens")
    parser.add_argument("command", choices=sorted([*COMMANDS, *OPTION_COMMANDS]))
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder the job writes below")
    parser.add_argument("--frames", help="folder that frame files land in (stream commands)")
    parser.add_argument("--model", help="folder of a saved classifier")
    parser.add_argument("--files", help="folder of archives, photos or stills")
    parser.add_argument("--before", help="date before which landed frames are compacted, as YYYY-MM-DD")
    parser.add_argument("--network", help="ONNX file of the network that embeds photos")
    parser.add_argument("--once", action="store_true", help="stop when caught up (stream commands)")
    args = parser.parse_args(argv)
    needed = OPTION_COMMANDS[args.command][1] if args.command in OPTION_COMMANDS else ("tables",)
    for option in needed:
        if not any(getattr(args, name) for name in option.split("|")):
            parser.error(f"{args.command} needs --{option.replace('|', ' or --')}")
    spark = SparkSession.builder.appName(f"scenelens {args.command}").getOrCreate()
    try:
        if args.command in COMMANDS:
            COMMANDS[args.command](spark, args.tables, args.out)
        else:
            OPTION_COMMANDS[args.command][0](spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
