"""The command line: `python -m fieldfuse <job> --help`."""

import argparse
import dataclasses
import importlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.images.views import ImageSettings
from fieldfuse.inputs import Inputs
from fieldfuse.models.backbone import DEFAULT_BACKBONE
from fieldfuse.models.descent import DEFAULT_TRAINING, TrainingSettings
from fieldfuse.models.disease import DiseaseModel
from fieldfuse.models.growing import DEFAULT_FOREST, ForestSettings
from fieldfuse.operators.photos import class_folders
from fieldfuse.operators.risk import label_balance
from fieldfuse.operators.slots import DEFAULT_REPLICATES
from fieldfuse.plans import (
    csv_dataset,
    dataset,
    evaluation,
    forest,
    prediction,
    reports,
    stores,
    training,
)
from fieldfuse.session import get_session
from fieldfuse.sources import files
from fieldfuse.sources.archive import read_photos
from fieldfuse.sources.tables import IMAGES_PER_FILE, write_table
from fieldfuse.streaming import ingest, monitoring, serving
from fieldfuse.streaming.io import await_any_and_stop, read_stream

Job = Callable[[SparkSession, argparse.Namespace], None]

PATH_OPTIONS = {
    "tables": "folder with the tables vocab_terms, climate_profiles, risk_priors and backbones",
    "photos": "folder with one subfolder per class, or a Parquet table of photo files",
    "dataset": "a built dataset, the tables leaf_samples and sample_images, or dataset.csv beside images/",
    "model": "a saved model, or a folder of model tables",
    "requests": "Parquet files of diagnosis requests",
    "scores": "Parquet files of logged scores",
    "samples": "Parquet files of labelled samples",
    "logs": "output of a training job, or a folder with the tables run_histories and epoch_scores",
    "csv": "a headed CSV file, or a folder of them",
    "output": "folder for the results",
}

# Settings that are offered as options under their own names.
DATASET_OPTIONS = {
    "image_size": "side of the stored images",
    "label_threshold": "risk from which a sample counts as diseased",
    "risk_deviation": "noise added to the prior risk",
}
TRAINING_OPTIONS = {
    "epochs": "passes over the training rows",
    "batch_size": "rows per step",
    "learning_rate": "in the first epoch",
    "weight_decay": "of AdamW",
    "train_percent": "of each class; the rest validates and tests",
    "tuned_blocks": "last blocks that --tune-backbone trains",
    "shards": "tasks that train side by side",
    "averaging_steps": "most steps of a shard between two averagings",
}


def build_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pair archive photos with climate readings, using no photo twice."""
    tables = Inputs(spark, args.tables)
    settings = dataset.DatasetSettings(
        replicates=None if args.all_photos else args.replicates,
        seed=args.seed,
        folder_map=dict(args.folder),
        **_get_option_values(DATASET_OPTIONS, args),
    )
    photos = read_photos(
        spark, args.photos, class_folders(tables.vocabulary, settings.folder_map)
    )
    samples = dataset.build_dataset(
        photos, tables.vocabulary, tables.lookup(), args.output, settings
    )
    label_balance(samples, settings.label_threshold).show()


def encode_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add category codes and indicators to a CSV of samples whose types are not declared, and describe its columns."""
    _, columns = csv_dataset.encode_csv(
        spark, args.csv, Inputs(spark, args.tables).vocabulary, args.output
    )
    columns.orderBy("position").show(columns.count())


def pack_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a dataset with its images bucketed, so that training and evaluation never shuffle them."""
    dataset.pack_dataset(*_read_dataset(spark, args), args.output)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the forest and the fusion network, test the best epoch and write reports."""
    tables = Inputs(spark, args.tables)
    training.train_model(
        *_read_dataset(spark, args),
        tables.vocabulary,
        tables.backbone(args.backbone),
        args.output,
        TrainingSettings(
            tune_backbone=args.tune_backbone,
            seed=args.seed,
            **_get_option_values(TRAINING_OPTIONS, args),
        ),
        _build_forest_settings(args),
        reuse_forest=args.reuse_forest,
        resume=args.resume,
        views=_load_image_settings(spark, args),
    )
    spark.read.parquet(f"{args.output}/reports/test_metrics").show(truncate=False)


def train_forest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, validate and save the climate-only forest."""
    samples, _ = _read_dataset(spark, args)
    forest.train_forest(
        samples,
        Inputs(spark, args.tables).vocabulary,
        args.output,
        _build_forest_settings(args),
    )


def grow_forest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the final climate forest on all complete samples, with fully grown trees."""
    samples, _ = _read_dataset(spark, args)
    forest.grow_full_forest(
        samples,
        Inputs(spark, args.tables).vocabulary,
        args.output,
        _build_forest_settings(args),
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test a saved model on held-out samples."""
    samples, images = _read_dataset(spark, args)
    evaluation.evaluate_model(
        samples, images, DiseaseModel.load(spark, args.model), args.output
    ).show(truncate=False)


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of requests with the three likeliest diseases and a risk score."""
    answers = prediction.predict_batch(
        spark, args.requests, args.photos, args.model, args.output
    )
    answers.groupBy("status").count().show()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables behind the learning curves, confusion matrices, importances and risk map."""
    vocabulary = Inputs(spark, args.tables).vocabulary
    samples, _ = _read_dataset(spark, args)
    reports.write_reports(
        args.logs, args.model, samples, vocabulary, args.output
    ).show()


def store_photos(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the archive's new photos to a table of 224 x 224 images."""
    vocabulary = Inputs(spark, args.tables).vocabulary
    stores.update_photo_store(
        read_photos(spark, args.photos, vocabulary.classes), vocabulary, args.output
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the image files in the output of store-photos, build-dataset or pack-dataset."""
    if files.exists(spark, f"{args.output}/dataset"):
        store = dataset.image_store(spark, args.output)
        store.compact(args.images_per_file)
    else:
        store = stores.compact_photo_store(spark, args.output, args.images_per_file)
    for path in store.leftovers():
        print(f"no longer used, and safe to delete: {path}")


def embed_images(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a dataset's new images to a table of backbone features."""
    _, images = _read_dataset(spark, args)
    stores.update_feature_store(
        images, Inputs(spark, args.tables).backbone(args.backbone), args.output
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables, and write its result under its name."""
    module, _, name = args.name.partition(".")
    run_query = getattr(importlib.import_module(f"fieldfuse.queries.{module}"), name)
    write_table(run_query(spark, args.tables), f"{args.output}/{name}").show()


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer requests as they arrive, each once."""
    requests = read_stream(spark, args.requests, "diagnosis_requests")
    model = DiseaseModel.load(spark, args.model)
    serving.serve_requests(
        requests, args.photos, model, args.output, args.interval
    ).awaitTermination()


def ingest_photos(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resize and store photos as they land in the archive."""
    vocabulary = Inputs(spark, args.tables).vocabulary
    pace = (args.interval, args.files_per_batch)
    await_any_and_stop(
        ingest.ingest_archive(spark, args.photos, vocabulary, args.output, *pace)
    )


def track_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep accuracy and macro-F1 of running training jobs current."""
    scores = read_stream(spark, args.scores, "epoch_scores")
    n_classes = Inputs(spark, args.tables).vocabulary.n_classes
    monitoring.track_epoch_metrics(
        scores, args.output, n_classes, args.interval
    ).awaitTermination()


def track_best_epochs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a registry of each run's best epoch."""
    scores = read_stream(spark, args.scores, "epoch_scores")
    n_classes = Inputs(spark, args.tables).vocabulary.n_classes
    monitoring.track_best_epochs(
        scores, args.output, n_classes, args.interval
    ).awaitTermination()


def track_climate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track per day and region which diseases the climate of incoming requests points to."""
    requests = read_stream(spark, args.requests, "diagnosis_requests")
    model = DiseaseModel.load(spark, args.model)
    stream = monitoring.track_daily_forest(
        requests, model.climate, model.vocabulary, args.output, args.interval
    )
    stream.awaitTermination()


def track_risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep regional risk and label balance current as samples are added."""
    samples = read_stream(spark, args.samples, "leaf_samples")
    vocabulary = Inputs(spark, args.tables).vocabulary
    monitoring.track_regional_risk(
        samples, vocabulary, args.output, args.interval
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldfuse", description="Crop disease prediction on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in (*paths, "output"):
            command.add_argument(
                f"--{name}", required=True, metavar="PATH", help=PATH_OPTIONS[name]
            )
        if "dataset" in paths:
            command.add_argument(
                "--label-column",
                default="label",
                help="the class column of a dataset.csv file",
            )
        return command

    command = add(build_dataset, "photos", "tables")
    size = command.add_mutually_exclusive_group()
    size.add_argument(
        "--replicates",
        type=int,
        default=DEFAULT_REPLICATES,
        help="slots per class, region and season",
    )
    size.add_argument(
        "--all-photos",
        action="store_true",
        help="as many replicates as it takes to use every photo",
    )
    command.add_argument(
        "--folder", nargs=2, action="append", default=[], metavar=("CLASS", "FOLDER")
    )
    _add_settings_options(command, DATASET_OPTIONS, dataset.DEFAULT_DATASET)
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add(train, "dataset", "tables")
    command.add_argument("--backbone", default=DEFAULT_BACKBONE)
    _add_settings_options(command, TRAINING_OPTIONS, DEFAULT_TRAINING)
    _add_forest_options(command)
    command.add_argument(
        "--image-settings",
        metavar="PATH",
        help="a JSON file with your own image chains",
    )
    command.add_argument(
        "--tune-backbone", action="store_true", help="train the backbone too"
    )
    command.add_argument(
        "--reuse-forest",
        action="store_true",
        help="load the forest saved in the output folder",
    )
    command.add_argument(
        "--resume", action="store_true", help="go on from the last finished epoch"
    )

    _add_forest_options(add(train_forest, "dataset", "tables"))
    _add_forest_options(add(grow_forest, "dataset", "tables"), depth=0)
    add(evaluate, "dataset", "model")
    add(predict, "requests", "photos", "model")
    add(report, "logs", "model", "dataset", "tables")
    add(encode_csv, "csv", "tables")
    add(pack_dataset, "dataset")
    add(store_photos, "photos", "tables")
    add(compact).add_argument("--images-per-file", type=int, default=IMAGES_PER_FILE)
    add(embed_images, "dataset", "tables").add_argument(
        "--backbone", default=DEFAULT_BACKBONE
    )
    add(query, "tables").add_argument(
        "name", help="module and function, such as runs.epoch_metrics"
    )

    ingesting = add(ingest_photos, "photos", "tables")
    ingesting.add_argument(
        "--files-per-batch", type=int, help="default: as many as fill the cluster"
    )
    for command in (
        add(serve, "requests", "photos", "model"),
        ingesting,
        add(track_metrics, "scores", "tables"),
        add(track_best_epochs, "scores", "tables"),
        add(track_climate, "requests", "model"),
        add(track_risk, "samples", "tables"),
    ):
        command.add_argument(
            "--interval",
            help='keep running, for example every "1 minute"; default: catch up and end',
        )
    return parser


def _add_settings_options(
    command: argparse.ArgumentParser, options: Mapping[str, str], defaults: object
) -> None:
    for name, meaning in options.items():
        default = getattr(defaults, name)
        option = f"--{name.replace('_', '-')}"
        command.add_argument(
            option,
            type=type(default),
            default=default,
            help=f"{meaning} (default: {default})",
        )


def _get_option_values(options: Mapping[str, str], args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in options}


def _read_dataset(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return dataset.read_dataset(spark, args.dataset, args.label_column)


def _load_image_settings(
    spark: SparkSession, args: argparse.Namespace
) -> ImageSettings:
    views = ImageSettings.parse(
        files.read_json_document(spark, args.image_settings)
        if args.image_settings
        else {}
    )
    return dataclasses.replace(
        views,
        preparation=views.preparation or dataset.photo_preparation(spark, args.dataset),
    )


def _add_forest_options(
    command: argparse.ArgumentParser, depth: int = DEFAULT_FOREST.max_depth
) -> None:
    command.add_argument("--trees", type=int, default=DEFAULT_FOREST.n_trees)
    command.add_argument(
        "--depth", type=int, default=depth, help=f"0 for no limit (default: {depth})"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        n_trees=args.trees, max_depth=args.depth or None, seed=args.seed
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldfuse").setLevel(logging.INFO)
    args.job(get_session(), args)
