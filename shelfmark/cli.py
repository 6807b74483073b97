"""Command-line interface with one subcommand per job. Paths may use any Spark file system."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmark.conventions import BATCH_SIZE, SEED, UNSEEN, VALIDATION
from shelfmark.jobs import dataset, encode, evaluate, export, metric_tables, train
from shelfmark.jobs.embed import PretrainedEncoder, embed_texts
from shelfmark.jobs.label_store import TrustedLabelStore
from shelfmark.jobs.model_inputs import write_model_inputs
from shelfmark.jobs.refresh import ModelRefresh
from shelfmark.jobs.taxonomy import flatten_taxonomy
from shelfmark.model.labels import LabelSet
from shelfmark.model.recipes import CLOSE_FIT_STAGES, FEATURE_STAGES, override_stages
from shelfmark.model.runs import TrainingRun
from shelfmark.model.store import load_model
from shelfmark.model.tokenizers import HashedNgrams, WordPieces
from shelfmark.model.training import Samples
from shelfmark.plans.catalog import named_queries
from shelfmark.session import get_session
from shelfmark.sources.database import URL_VARIABLE
from shelfmark.sources.datasets import DatasetFolders, read_vocabulary
from shelfmark.sources.outside_extracts import ExtractFormat
from shelfmark.sources.tables import read_table, write_table
from shelfmark.streaming import labels as label_streams
from shelfmark.streaming import metrics as metric_streams
from shelfmark.streaming.arrivals import read_file_stream
from shelfmark.workspace import scratch_scope

# Source table for each streaming job.
STREAM_TABLES = {
    "trusted-labels": "sub_ocrs",
    "classify-texts": "sub_ocrs",
    "new-segments": "sub_ocrs",
    "clean-variants": "fuzzy_mappings",
    "daily-accuracy": "eval_scores",
    "metric-history": "training_logs",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and clean up its scratch tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = get_session(args.master)
    with scratch_scope():
        args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for flag in required_flags:
            command.add_argument(flag, required=True)
        return command

    command = add_command("export", _export, "--output-dir")
    command.add_argument("--queries-dir", help="by default, the two standard extracts")
    command.add_argument(
        "--data-dir", help="query these Parquet tables instead of a database"
    )
    command.add_argument("--url", help=f"JDBC URL; by default ${URL_VARIABLE}")
    command.add_argument("--connections", type=int, default=1)
    command.add_argument("--split-by", nargs="+", default=(), metavar="INTEGER_COLUMN")
    command.add_argument(
        "--by-range", action="store_true", help="split by ranges, not remainders"
    )

    add_command("ingest", _ingest, "--data-dir", "--output", "--quarantine")

    command = add_command("update-labels", _update_labels, "--data-dir", "--store-dir")
    command.add_argument("--increment-no", type=int, required=True)

    output_flags = ("--vocabulary-out", "--records-out", "--categories-out")
    command = add_command("encode", _encode, "--extract", *output_flags)
    command.add_argument("--vocabulary-in", help="encode with this earlier vocabulary")
    command.add_argument("--quarantine", help="for records that it cannot express")
    command.add_argument("--strict", action="store_true", help="fail on such records")
    _add_format_options(command, "--headings")

    command = add_command(
        "prepare", _prepare, "--raw-dir", "--train-dir", "--validation-dir"
    )
    command.add_argument("--seed", type=int, default=SEED)
    command.add_argument("--split-by-text", action="store_true")
    _add_format_options(command, "--verified-headings", "--variant-headings")

    add_command("breadcrumbs", _build_breadcrumbs, "--input", "--output")

    dataset_flags = ("--train-dir", "--validation-dir")
    command = add_command(
        "train", _train, *dataset_flags, "--artifact-dir", "--experiment"
    )
    _add_training_options(command)
    command.add_argument("--buckets", type=int, default=HashedNgrams().buckets)
    command.add_argument(
        "--encoder-dir", help="fine-tune the word_pieces table of this folder"
    )

    experiment_flags = ("--data-dir", "--artifact-dir", "--experiment")
    command = add_command(
        "train-tracked", _train_tracked, *experiment_flags, "--history"
    )
    _add_training_options(command)
    command.add_argument(
        "--run-id", type=int, required=True, help="its number in the history"
    )
    command.add_argument(
        "--measure", nargs="*", default=[VALIDATION, UNSEEN], metavar="SET"
    )

    command = add_command("train-heads", _train_heads, *experiment_flags)
    _add_training_options(command)
    command.add_argument(
        "--staged", action="store_true", help="two stages, with noise and dropout"
    )

    add_command("batches", _write_batches, "--data-dir", "--output")

    add_command("evaluate", _evaluate, "--model-dir", *dataset_flags, "--output-dir")

    command = add_command("refresh", _refresh, "--data-dir", "--work-dir")
    command.add_argument("--seed", type=int, default=SEED)

    command = add_command("refit", _refit, "--data-dir", "--model-dir", "--output")
    command.add_argument("--seed", type=int, default=SEED)

    command = add_command("classify", _classify, "--model-dir", "--input", "--output")
    command.add_argument("--text-column", default="ocr")

    command = add_command(
        "embed", _embed, "--onnx-model", "--pieces", "--input", "--output"
    )
    command.add_argument("--text-column", default="ocr")

    add_command("record-history", _record_history, "--data-dir", "--output")
    add_command("record-scores", _record_scores, "--data-dir", "--output")

    command = add_command("stream", _stream, "--arrivals-dir", "--output-dir")
    command.add_argument("job", choices=STREAM_TABLES)
    command.add_argument("--static-dir", help="holds the review log, or the model")
    command.add_argument(
        "--interval", help='such as "1 minute"; by default, stop when caught up'
    )
    command.add_argument("--files-per-delivery", type=int)

    command = add_command("query", _query, "--data-dir")
    command.add_argument("name", choices=named_queries(), metavar="NAME")
    command.add_argument(
        "--output", help="write the result here instead of showing its top"
    )
    return parser


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, default=SEED)
    parser.add_argument("--learning-rate", type=float, help="of the first stage")
    parser.add_argument("--epochs", type=int, help="of each stage")
    parser.add_argument("--updates", type=int, help="per epoch of the first stage")
    parser.add_argument("--batch-size", type=int, default=BATCH_SIZE)


def _training_settings(args: Namespace) -> dict[str, float | None]:
    names = ("learning_rate", "epochs", "updates", "batch_size", "seed")
    return {name: getattr(args, name) for name in names}


def _add_format_options(parser: argparse.ArgumentParser, *header_flags: str) -> None:
    def parse_header_mapping(pair: str) -> tuple[str, str]:
        header, column = pair.rsplit("=", 1)
        return header, column

    for flag in header_flags:
        kwargs = {
            "nargs": "+",
            "type": parse_header_mapping,
            "metavar": "HEADING=COLUMN",
        }
        parser.add_argument(
            flag, default=[], help="the extract's own headings", **kwargs
        )
    parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no field has any, so files can be split",
    )


def _extract_format(
    args: Namespace, header_mappings: Sequence[tuple[str, str]]
) -> ExtractFormat:
    return ExtractFormat(dict(header_mappings), line_breaks=not args.no_line_breaks)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Run every saved extract query and write its result as CSV."""
    if args.data_dir:
        export.register_source_tables(spark, args.data_dir)
        queries_dir = args.queries_dir or export.standard_queries(spark)
        print(export.export_extracts(spark, queries_dir, args.output_dir))
    else:
        options = {
            "url": args.url,
            "connections": args.connections,
            "by_range": args.by_range,
        }
        folders = (args.output_dir, args.queries_dir)
        print(export.download_extracts(spark, *folders, args.split_by, **options))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse manually downloaded extracts and quarantine malformed records."""
    lines_df = read_table(spark, args.data_dir, "export_lines")
    valid_df, quarantined_df = export.ingest_export_lines(
        lines_df, args.output, args.quarantine
    )
    print(f"{valid_df.count()} records stored, {quarantined_df.count()} quarantined")


def _update_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge new OCR records and reviews into the trusted label store."""
    new_dfs = [
        read_table(spark, args.data_dir, name)
        for name in ("sub_ocrs", "classified_ocrs")
    ]
    store = TrustedLabelStore(spark, args.store_dir)
    store.apply(args.increment_no, *new_dfs)
    _show(store.changes(args.increment_no).groupBy("change_kind").count())


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Clean the verified extract and encode its codes as class ids."""
    outputs = encode.EncodingOutputs(
        args.vocabulary_out, args.records_out, args.categories_out
    )
    extract_format = _extract_format(args, args.headings)
    if args.vocabulary_in:
        quarantine_path = args.quarantine or f"{args.records_out.rstrip('/')}-rejected"
        paths = (args.extract, args.vocabulary_in, outputs, quarantine_path)
        report = encode.encode_with_vocabulary(
            spark, *paths, strict=args.strict, extract_format=extract_format
        )
    else:
        report = encode.encode_extract(spark, args.extract, outputs, extract_format)
    print(report)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build the train, validation and unseen-category splits from the raw extracts."""
    folders = DatasetFolders(args.train_dir, args.validation_dir)
    options = {
        "seed": args.seed,
        "split_by_text": args.split_by_text,
        "verified_format": _extract_format(args, args.verified_headings),
        "variant_format": _extract_format(args, args.variant_headings),
    }
    print(dataset.build_dataset(spark, args.raw_dir, folders, **options))


def _build_breadcrumbs(spark: SparkSession, args: Namespace) -> None:
    """Flatten the taxonomy sheet into category codes with breadcrumb paths."""
    flatten_taxonomy(spark, args.input, args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the text classifier on prepared splits, or resume an interrupted experiment."""
    folders = DatasetFolders(args.train_dir, args.validation_dir)
    pieces_df = (
        read_table(spark, args.encoder_dir, "word_pieces") if args.encoder_dir else None
    )
    _, run = train.train_text_model(
        Samples.of_texts(folders.read_splits(spark), train.TRAINING_ROW_KEY),
        read_vocabulary(spark, folders.vocabulary_path),
        args.artifact_dir,
        args.experiment,
        word_pieces=pieces_df,
        ngrams=HashedNgrams(args.buckets),
        **_training_settings(args),
    )
    _show_run(run)


def _train_tracked(spark: SparkSession, args: Namespace) -> None:
    """Train on the labelled samples, logging every batch and adding the run to a history table."""
    run, _ = train.train_tracked(
        read_table(spark, args.data_dir, "labelled_samples"),
        read_table(spark, args.data_dir, "saved_labels"),
        args.artifact_dir,
        args.experiment,
        args.history,
        run_id=args.run_id,
        measured_sets=args.measure,
        **_training_settings(args),
    )
    _show_run(run)


def _train_heads(spark: SparkSession, args: Namespace) -> None:
    """Train the heads on cached encoder features, or resume an interrupted experiment."""
    features_df = read_table(spark, args.data_dir, "encoder_features")
    labels = LabelSet.from_table(read_table(spark, args.data_dir, "saved_labels"))
    run = TrainingRun(spark, f"{args.artifact_dir}/{args.experiment}")
    initial_model, samples = train.heads_on_features(features_df, labels)
    stages = FEATURE_STAGES if args.staged else CLOSE_FIT_STAGES
    stages = override_stages(stages, args.learning_rate, args.epochs, args.updates)
    run.train(
        initial_model,
        replace(samples, batch_size=args.batch_size),
        stages,
        seed=args.seed,
    )
    _show_run(run)


def _write_batches(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled samples as preprocessed batches for an external trainer."""
    samples_df = read_table(spark, args.data_dir, "labelled_samples")
    tokenizer = WordPieces.from_table(read_table(spark, args.data_dir, "word_pieces"))
    labels = LabelSet.from_table(read_table(spark, args.data_dir, "saved_labels"))
    write_model_inputs(samples_df, tokenizer, labels, args.output)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model on all splits, with per-class metrics for the unseen categories."""
    model = load_model(spark, args.model_dir)
    folders = DatasetFolders(args.train_dir, args.validation_dir)
    unseen_df = evaluate.assign_random_sample_ids(
        folders.read_split(spark, UNSEEN), train.TRAINING_ROW_KEY
    )
    by_class_df = evaluate.class_report(
        model, unseen_df, "sample_id", f"{args.output_dir}/unseen_rows"
    )
    by_split_df = evaluate.evaluate_sets(model, folders.read_splits(spark))
    _show(
        write_table(by_split_df, f"{args.output_dir}/sets").orderBy(
            "split_name", "depth"
        )
    )
    _show(
        write_table(by_class_df, f"{args.output_dir}/unseen_classes").orderBy(
            "class_id"
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Export, prepare, train and evaluate. Rerun to resume after an interruption."""
    export.register_source_tables(spark, args.data_dir)
    refresh = ModelRefresh(spark, args.work_dir, args.seed)
    refresh.run()
    _show(refresh.evaluation().orderBy("split_name", "depth"))


def _refit(spark: SparkSession, args: Namespace) -> None:
    """Train on the full dataset with no holdout, then classify every receipt text."""
    source_dfs = [
        read_table(spark, args.data_dir, name) for name in export.SOURCE_TABLES
    ]
    train.refit_and_classify(*source_dfs, args.model_dir, args.output, seed=args.seed)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Add a saved model's predicted class ids and category code to a Parquet table of texts."""
    model = load_model(spark, args.model_dir)
    write_table(
        model.classify(spark.read.parquet(args.input), args.text_column), args.output
    )


def _embed(spark: SparkSession, args: Namespace) -> None:
    """Add a pretrained encoder's pooled and per-token embeddings to a Parquet table of texts."""
    encoder = PretrainedEncoder.from_files(spark, args.onnx_model, args.pieces)
    embed_texts(spark.read.parquet(args.input), encoder, args.output, args.text_column)


def _record_history(spark: SparkSession, args: Namespace) -> None:
    """Add per-epoch metrics from the training logs to a history table."""
    metric_tables.record_history(
        read_table(spark, args.data_dir, "training_logs"), args.output
    )


def _record_scores(spark: SparkSession, args: Namespace) -> None:
    """Evaluate saved model outputs and add the results to a metrics table."""
    scores_df = read_table(spark, args.data_dir, "eval_scores")
    _show(metric_tables.record_evaluation(scores_df, args.output))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in a directory."""

    def require_static_dir() -> str:
        if not args.static_dir:
            raise SystemExit(f"{args.job} needs --static-dir")
        return args.static_dir

    stream_df = read_file_stream(
        spark, args.arrivals_dir, STREAM_TABLES[args.job], args.files_per_delivery
    )
    sink_args = (args.output_dir, args.interval)
    match args.job:
        case "trusted-labels":
            reviews_df = read_table(spark, require_static_dir(), "classified_ocrs")
            job = label_streams.maintain_trusted_labels(
                stream_df, reviews_df, *sink_args
            )
        case "classify-texts":
            job = label_streams.classify_new_texts(
                stream_df, load_model(spark, require_static_dir()), *sink_args
            )
        case "new-segments":
            vocab_df = read_table(spark, require_static_dir(), "saved_labels")
            job = label_streams.watch_new_segments(stream_df, vocab_df, *sink_args)
        case "clean-variants":
            job = label_streams.maintain_clean_variants(stream_df, *sink_args)
        case "daily-accuracy":
            job = metric_streams.track_daily_accuracy(stream_df, *sink_args)
        case _:
            job = metric_streams.maintain_metric_history(stream_df, *sink_args)
    _show(job.when_finished())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of Parquet tables."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result_df, args.output)
    else:
        _show(result_df)


def _show_run(run: TrainingRun) -> None:
    _show(run.history().orderBy("epoch_no"))
    print(f"best checkpoint: {run.best_checkpoint()}")
    print(f"final model: {run.final_path}")


def _show(df: DataFrame) -> None:
    df.show(20, truncate=60)
