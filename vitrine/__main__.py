"""Command line: run one job over a tables folder and write its result.

    python -m vitrine JOB TABLES_DIR OUTPUT [--format parquet] [--list]

The session comes from ``SparkSession.builder`` (so ``spark-submit``
settings apply); ``spark.checkpoint.dir`` must name a shared folder on a
cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vitrine.plans import catalog, cells, changes, feedback, personalize, reports, search, shoppers, vectors
from vitrine.session import RECOMMENDED_CONF, ensure_checkpoint_dir

JOBS = {
    "prepare_catalog": catalog.prepare_catalog,
    "catalog_search_text": catalog.catalog_search_text,
    "latest_catalog": catalog.latest_catalog,
    "incomplete_products": catalog.incomplete_products,
    "embed_product_descriptions": search.embed_product_descriptions,
    "build_text_index": search.build_text_index,
    "embed_questions": search.embed_questions,
    "search_by_text": search.search_by_text,
    "search_batch": search.search_batch,
    "result_images": search.result_images,
    "answer_request": search.answer_request,
    "build_vector_index": vectors.build_vector_index,
    "invalid_product_vectors": vectors.invalid_product_vectors,
    "search_by_vector": vectors.search_by_vector,
    "search_batch_vectors": vectors.search_batch_vectors,
    "similar_products": vectors.similar_products,
    "missing_question_vectors": vectors.missing_question_vectors,
    "index_status": vectors.index_status,
    "vectors_to_refresh": vectors.vectors_to_refresh,
    "sync_vector_index": vectors.sync_vector_index,
    "cluster_product_vectors": cells.cluster_product_vectors,
    "search_approximate": cells.search_approximate,
    "similar_products_approximate": cells.similar_products_approximate,
    "apply_product_changes": changes.apply_product_changes,
    "table_changes": changes.table_changes,
    "sync_index": changes.sync_index,
    "refresh_index": changes.refresh_index,
    "ingest_shopper_records": shoppers.ingest_shopper_records,
    "invalid_shopper_records": shoppers.invalid_shopper_records,
    "upsert_shoppers": shoppers.upsert_shoppers,
    "customer_lookup": shoppers.customer_lookup,
    "persona_prompts": shoppers.persona_prompts,
    "generate_personas": shoppers.generate_personas,
    "refresh_personas": shoppers.refresh_personas,
    "attach_persona": personalize.attach_persona,
    "description_prompts": personalize.description_prompts,
    "personalize_descriptions": personalize.personalize_descriptions,
    "personalized_search": personalize.personalized_search,
    "personalize_one_request": personalize.personalize_one_request,
    "seller_index_coverage": reports.seller_index_coverage,
    "price_history": reports.price_history,
    "catalog_change_feed": changes.catalog_change_feed,
    "question_vector_backlog": vectors.question_vector_backlog,
    "search_relevance": feedback.search_relevance,
    "compare_index_versions": feedback.compare_index_versions,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description="Run one vitrine job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.tables_dir or not args.output:
        parser.error("TABLES_DIR and OUTPUT are required")
    builder = SparkSession.builder.appName(f"vitrine-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    JOBS[args.job](spark, args.tables_dir).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
