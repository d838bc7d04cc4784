"""Import and export a layer's table as a folder with one file per document."""

from pyspark.sql import functions as F

from acervo.functions.text import decode_utf8
from acervo.operators.relational import repartition_small_input
from acervo.plans.outcome import Outcome, finish_job
from acervo.sources.files import export_files, read_files, scan_file_manifest
from acervo.storage.table import Table


def import_folder(root: str, prefix: str, layer: Table) -> Outcome:
    """Append the files under `root` that start with `prefix` to a layer, reading only new ones."""
    existing = layer.read()
    manifest = scan_file_manifest(layer.spark, root, prefix)
    new_files = read_files(manifest.join(existing, "blob_path", "left_anti"), root)
    blobs = new_files.withColumns(
        {"updated_at": F.col("modified_at"), "html": decode_utf8("content")}
    )
    appended = layer.append(
        blobs.unionByName(existing.limit(0), allowMissingColumns=True)
    )
    return finish_job("import folder", appended.rows, imported=appended.count)


def export_layer(layer: Table, root: str) -> Outcome:
    """Write each blob in a layer to its path under `root` and return the rejected rows."""
    rejected = export_files(
        repartition_small_input(layer.read().withColumnRenamed("html", "content")), root
    )
    return finish_job("export layer", rejected, set_aside=rejected.count())
