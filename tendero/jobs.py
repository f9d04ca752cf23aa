"""Runnable jobs: each reads the shop's tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one ``<table>.parquet`` per raw table. Jobs that write (staged CSV, loaded
tables, stream progress) write under a fresh folder inside the shared work
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions import mining
from tendero.operators import (approx, constraints, insert_ignore, integrity, normalize, persons,
                               profiling, subset, transcripts)
from tendero.plans import extract, ledger, load, merge, refresh, repair, reports, views
from tendero.schema import SPECS, STORED
from tendero.session import fresh_dir
from tendero.sources import landed, staging_csv
from tendero.sources.stored import StoredTables
from tendero.sources.tables import read_table
from tendero.streaming import landed_orders as landed_orders_stream
from tendero.streaming import mine_calls as mine_calls_stream
from tendero.streaming import monthly_orders as monthly_orders_stream
from tendero.streaming import sources as stream_sources


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- reporting views -------------------------------------------------------

def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delivered orders, units and revenue per product category,
    published as ``vista_ventas_por_categoria``."""
    df = views.sales_by_category(_t(spark, tables_dir, "pedidos"),
                                 _t(spark, tables_dir, "detalle_pedido"),
                                 _t(spark, tables_dir, "productos"),
                                 _t(spark, tables_dir, "categorias"))
    df.createOrReplaceTempView(views.VIEW_NAMES["sales_by_category"])
    return df


def monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order counts by state, gross revenue and mean ticket,
    published as ``vista_pedidos_mensuales``."""
    df = views.monthly_orders(_t(spark, tables_dir, "pedidos"),
                              _t(spark, tables_dir, "detalle_pedido"))
    df.createOrReplaceTempView(views.VIEW_NAMES["monthly_orders"])
    return df


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer value report, published as ``vista_clientes_resumen``."""
    df = views.customer_summary(_t(spark, tables_dir, "usuarios"),
                                _t(spark, tables_dir, "pedidos"))
    df.createOrReplaceTempView(views.VIEW_NAMES["customer_summary"])
    return df


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the three views and report their row counts."""
    return views.publish_reports(spark, _t(spark, tables_dir, "pedidos"),
                                 _t(spark, tables_dir, "detalle_pedido"),
                                 _t(spark, tables_dir, "productos"),
                                 _t(spark, tables_dir, "categorias"),
                                 _t(spark, tables_dir, "usuarios"))


# --- cleaning of users -----------------------------------------------------

def squeeze_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with each whitespace run in their text profile fields made one space, trimmed."""
    return normalize.squeeze_whitespace(_t(spark, tables_dir, "usuarios"))


def normalize_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's e-mail lower-cased and trimmed, not validated."""
    return normalize.normalize_email(
        _t(spark, tables_dir, "usuarios").select("usuario_id", "email"))


def normalize_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's gender with the known spellings recoded to Femenino, Masculino or Otro."""
    return normalize.normalize_gender(
        _t(spark, tables_dir, "usuarios").select("usuario_id", "genero"))


def normalize_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's phone reduced to 7-15 digits without extensions, else null."""
    return normalize.normalize_phone(
        _t(spark, tables_dir, "usuarios").select("usuario_id", "telefono"))


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' first names, surnames and cities title-cased run of letters by run of letters."""
    return normalize.title_case(
        _t(spark, tables_dir, "usuarios").select("usuario_id", "nombre", "apellido", "ciudad"))


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users cleaned: whitespace, e-mail, gender, phone, then name and city case."""
    return normalize.clean_users(_t(spark, tables_dir, "usuarios"))


# --- transcript mining -----------------------------------------------------

def customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered lines of each call spoken by the customer."""
    return transcripts.customer_lines(_t(spark, tables_dir, "llamadas"))


def mine_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone stated on each customer line (first-hit rule), or null."""
    return transcripts.mine_phone(customer_lines(spark, tables_dir))


def mine_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age stated on each customer line as 'tengo N años', or null."""
    return transcripts.mine_age(customer_lines(spark, tables_dir))


def mine_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gender stated on each customer line; short forms fire with no value."""
    return transcripts.mine_gender(customer_lines(spark, tables_dir))


def mine_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first name and surname stated on each customer line, or nulls."""
    return transcripts.mine_name(customer_lines(spark, tables_dir))


def mine_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first e-mail address on each customer line, lower-cased, or null."""
    return transcripts.mine_email(customer_lines(spark, tables_dir))


def mine_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city stated on each customer line, title-cased, or null."""
    return transcripts.mine_city(customer_lines(spark, tables_dir))


def mine_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call mined into the seven profile fields it states."""
    return transcripts.mine_calls(_t(spark, tables_dir, "llamadas"))


def mine_calls_with_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine each call transcript with the strict rules, which avoid most false hits."""
    return transcripts.mine_calls(_t(spark, tables_dir, "llamadas"), mining.STRICT_RULES)


def call_mining_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile field, how many calls yield it, out of all calls."""
    return transcripts.call_mining_stats(_t(spark, tables_dir, "llamadas"))


def first_call_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first recorded call (lowest call_pos, then llamada_id)."""
    return transcripts.first_call_per_user(_t(spark, tables_dir, "llamadas"))


# --- profiling -------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls of every users column, to see which fields need repair."""
    return profiling.null_profile(_t(spark, tables_dir, "usuarios"))


def incomplete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows missing at least one profile field; their ids drive call mining."""
    return profiling.incomplete_rows(_t(spark, tables_dir, "usuarios"))


def still_incomplete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows still missing a profile field after backfilling from calls."""
    return profiling.still_incomplete(repair.backfill_users(_t(spark, tables_dir, "usuarios"),
                                                            _t(spark, tables_dir, "llamadas")))


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized e-mails held by two or more users, since a load keeps only the first."""
    return profiling.shared_emails(_t(spark, tables_dir, "usuarios"))


RAW_TABLES = ("usuarios", "llamadas", "pedidos", "detalle_pedido", "productos", "categorias",
              "respuestas_api")


def repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated first-column keys and exact repeated rows of every raw table."""
    parts = [profiling.repeated_keys(_t(spark, tables_dir, n), n) for n in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of extraction and loading."""
    usuarios = _t(spark, tables_dir, "usuarios")
    llamadas = _t(spark, tables_dir, "llamadas")
    pedidos = _t(spark, tables_dir, "pedidos")
    detalle = _t(spark, tables_dir, "detalle_pedido")
    productos = _t(spark, tables_dir, "productos")
    incomplete = profiling.incomplete_rows(usuarios)
    with_call = (incomplete.select("usuario_id").distinct()
                 .join(llamadas.select("usuario_id"), "usuario_id", "left_semi"))
    return profiling.stage_counts([
        ("usuarios", usuarios), ("pedidos", pedidos), ("detalle_pedido", detalle),
        ("productos", productos), ("categorias", _t(spark, tables_dir, "categorias")),
        ("usuarios_incompletos", incomplete),
        ("usuarios_con_llamada", with_call),
        ("usuarios_aun_incompletos",
         profiling.still_incomplete(repair.backfill_users(usuarios, llamadas))),
        ("pedidos_descartados", integrity.discarded_orders(pedidos, usuarios)),
        ("detalles_descartados", integrity.discarded_lines(detalle, pedidos, usuarios, productos)),
    ])


# --- repair ----------------------------------------------------------------

def backfill_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with null profile fields filled from their first call, not cleaned."""
    return repair.backfill_users(_t(spark, tables_dir, "usuarios"), _t(spark, tables_dir, "llamadas"))


def repair_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and clean all users, stage them as CSV and return them.

    The backfilled users are checkpointed once, so calls are mined once;
    the report of users still missing a profile field (before cleaning),
    the staged CSV folder (under the work folder) and the returned cleaned
    users all read that checkpoint.
    """
    backfilled = repair.backfill_users(_t(spark, tables_dir, "usuarios"),
                                       _t(spark, tables_dir, "llamadas")).checkpoint()
    staged = fresh_dir(spark, "staged")
    profiling.still_incomplete(backfilled).write.parquet(f"{staged}/usuarios_aun_incompletos")
    users = normalize.clean_users(backfilled)
    staging_csv.write_csv(users, f"{staged}/usuarios")
    return users


def repair_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile field, null rows before repair, after backfill and after cleaning."""
    return repair.repair_coverage(_t(spark, tables_dir, "usuarios"), _t(spark, tables_dir, "llamadas"))


def customer_summary_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer value report over repaired and cleaned users."""
    users = repair.repair_users(_t(spark, tables_dir, "usuarios"),
                                _t(spark, tables_dir, "llamadas")).users
    return views.customer_summary(users, _t(spark, tables_dir, "pedidos"))


# --- referential integrity and column rules --------------------------------

def orders_with_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose user exists."""
    return integrity.orders_with_user(_t(spark, tables_dir, "pedidos"), _t(spark, tables_dir, "usuarios"))


def discarded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dropped for a null or unknown user, with the reason."""
    return integrity.discarded_orders(_t(spark, tables_dir, "pedidos"), _t(spark, tables_dir, "usuarios"))


def lines_with_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order kept its user and whose product exists."""
    return integrity.lines_with_parents(_t(spark, tables_dir, "detalle_pedido"),
                                        _t(spark, tables_dir, "pedidos"),
                                        _t(spark, tables_dir, "usuarios"),
                                        _t(spark, tables_dir, "productos"))


def discarded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines dropped for a missing or discarded order or product, with the first reason."""
    return integrity.discarded_lines(_t(spark, tables_dir, "detalle_pedido"),
                                     _t(spark, tables_dir, "pedidos"),
                                     _t(spark, tables_dir, "usuarios"),
                                     _t(spark, tables_dir, "productos"))


def orphan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows on the four parent links of the raw shop tables."""
    return integrity.orphan_audit({n: _t(spark, tables_dir, n) for n in
                                   ("pedidos", "usuarios", "detalle_pedido", "productos",
                                    "categorias")})


def _violations(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rule violations of a raw table; the violating rows are quarantined
    with their rules under the work folder first."""
    spec = SPECS[name]
    parents = ({"categoria_id": _t(spark, tables_dir, "categorias").select("categoria_id")}
               if name == "productos" else None)
    folder = f"{fresh_dir(spark, 'cuarentena')}/{name}"
    constraints.quarantine(_t(spark, tables_dir, name), spec, parents).write.parquet(folder)
    return (spark.read.parquet(folder)
            .select(spec.primary_key, F.explode("reglas").alias("regla")).distinct())


def constraint_violations_categorias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category rows breaking the declared column rules, one row per rule."""
    return _violations(spark, tables_dir, "categorias")


def constraint_violations_productos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows breaking the column rules or pointing to no category."""
    return _violations(spark, tables_dir, "productos")


def constraint_violations_usuarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows breaking the declared column rules, one row per rule."""
    return _violations(spark, tables_dir, "usuarios")


def constraint_violations_pedidos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows breaking the declared column rules, one row per rule."""
    return _violations(spark, tables_dir, "pedidos")


def constraint_violations_detalle_pedido(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line rows breaking the declared column rules, one row per rule."""
    return _violations(spark, tables_dir, "detalle_pedido")


# --- first-row-wins insertion and loading ----------------------------------

def insert_ignore_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users a load into an empty table inserts: by id, then e-mail, then
    the other columns; any repeat of an id or e-mail is skipped."""
    spec = SPECS["usuarios"]
    batch = _t(spark, tables_dir, "usuarios").distinct()
    order = ["usuario_id", "email"] + [c for c in spec.columns if c not in ("usuario_id", "email")]
    return insert_ignore.insert_ignore(batch, ["usuario_id", "email"], insert_ignore.ordering(order))


def insert_ignore_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories a load into an empty table inserts, id or name repeats skipped."""
    spec = SPECS["categorias"]
    batch = _t(spark, tables_dir, "categorias").distinct()
    return insert_ignore.insert_ignore(batch, ["categoria_id", "nombre"],
                                       insert_ignore.ordering(spec.columns))


def _shop_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s.name: _t(spark, tables_dir, s.name) for s in STORED}


def load_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five tables into new, empty stored tables and report."""
    return load.load_all(spark, _shop_tables(spark, tables_dir), fresh_dir(spark, "tienda")).report


def reload_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load that stops after usuarios, then the resumed load's report."""
    root = fresh_dir(spark, "tienda")
    load.load_all(spark, _shop_tables(spark, tables_dir), root, stop_after="usuarios")
    return load.load_all(spark, _shop_tables(spark, tables_dir), root).report


def _loaded(spark: SparkSession, tables_dir: str) -> StoredTables:
    return load.load_all(spark, _shop_tables(spark, tables_dir), fresh_dir(spark, "tienda")).stored


def monthly_orders_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly orders report over what a constrained load stores."""
    stored = _loaded(spark, tables_dir)
    return views.monthly_orders(stored.read("pedidos"), stored.read("detalle_pedido"))


def sales_by_category_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by category over what a constrained load stores."""
    stored = _loaded(spark, tables_dir)
    return views.sales_by_category(stored.read("pedidos"), stored.read("detalle_pedido"),
                                   stored.read("productos"), stored.read("categorias"))


# --- staged CSV ------------------------------------------------------------

SHOP_TABLES = ("usuarios", "pedidos", "detalle_pedido", "productos", "categorias")


def export_staging_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the five shop tables as CSV folders and report rows written."""
    root = fresh_dir(spark, "staged")
    return staging_csv.export_tables({n: _t(spark, tables_dir, n) for n in SHOP_TABLES}, root)


def import_staging_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage usuarios as CSV, then read it back by header name, typed."""
    folder = f"{fresh_dir(spark, 'staged')}/usuarios"
    staging_csv.write_csv(_t(spark, tables_dir, "usuarios"), folder)
    return staging_csv.read_csv(spark, folder, SPECS["usuarios"].schema)


# --- samples, limits and pages ---------------------------------------------

def sample_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable, seeded sample of 500 distinct users."""
    return subset.sample_rows(_t(spark, tables_dir, "usuarios"), "usuario_id", 500, seed=42)


def first_orders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most the first two distinct orders of every user, ranked."""
    return subset.first_per_user_orders(_t(spark, tables_dir, "pedidos"), 2)


def capped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' first two orders in user order, cut at exactly 500 orders."""
    return subset.capped_orders(_t(spark, tables_dir, "usuarios"), _t(spark, tables_dir, "pedidos"))


def capped_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the capped orders in order sequence, cut at exactly 500 lines."""
    orders = capped_orders(spark, tables_dir)
    return subset.capped_order_lines(orders, _t(spark, tables_dir, "detalle_pedido"))


def product_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page (120) of products by id."""
    return subset.page(_t(spark, tables_dir, "productos"), "producto_id", 120, 0)


def category_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page (15) of categories by id."""
    return subset.page(_t(spark, tables_dir, "categorias"), "categoria_id", 15, 0)


def extract_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract a linked sample, stage it as CSV and report rows per table."""
    ex = extract.extract_subset(*[_t(spark, tables_dir, n) for n in SHOP_TABLES])
    return staging_csv.export_tables(ex.frames(), fresh_dir(spark, "extracto"))


def extract_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair users, stage the whole shop as CSV, load the staged files and report."""
    tables = _shop_tables(spark, tables_dir) | {"llamadas": _t(spark, tables_dir, "llamadas")}
    return extract.extract_and_load(spark, tables, fresh_dir(spark, "staged"),
                                    fresh_dir(spark, "tienda")).report


# --- landed API responses --------------------------------------------------

def failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API responses that yield no usable records, with the reason."""
    return landed.failed_requests(_t(spark, tables_dir, "respuestas_api"))


def landed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order records typed, with defaults and the fields that failed to convert."""
    return landed.landed_orders(_t(spark, tables_dir, "respuestas_api"))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order-line records typed, with defaults and failed fields."""
    return landed.landed_lines(_t(spark, tables_dir, "respuestas_api"))


def landed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed user records typed, with the account-state default and failed fields."""
    return landed.landed_users(_t(spark, tables_dir, "respuestas_api"))


def landed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed call records, numbered by their position in the response."""
    return landed.landed_calls(_t(spark, tables_dir, "respuestas_api"))


def _stored_copy(spark: SparkSession, tables_dir: str, *names: str) -> StoredTables:
    """Stored tables under the work folder holding the given raw tables."""
    stored = StoredTables(spark, fresh_dir(spark, "tienda"))
    for n in names:
        stored.append(n, _t(spark, tables_dir, n), "inicial")
    return stored


def insert_ignore_landed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed orders into a stored copy of pedidos; the inserted rows."""
    stored = _stored_copy(spark, tables_dir, "pedidos")
    inserted = merge.insert_ignore_landed_orders(
        _t(spark, tables_dir, "respuestas_api"), stored.read("pedidos"),
        _t(spark, tables_dir, "usuarios")).checkpoint()
    stored.append("pedidos", inserted, "recibidos")
    return inserted


def insert_ignore_landed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed users into a stored copy of usuarios; the inserted rows."""
    stored = _stored_copy(spark, tables_dir, "usuarios")
    inserted = merge.insert_ignore_landed_users(
        _t(spark, tables_dir, "respuestas_api"), stored.read("usuarios")).checkpoint()
    stored.append("usuarios", inserted, "recibidos")
    return inserted


def customer_summary_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer value report after merging newly landed orders."""
    pedidos = _t(spark, tables_dir, "pedidos")
    usuarios = _t(spark, tables_dir, "usuarios")
    inserted = merge.insert_ignore_landed_orders(_t(spark, tables_dir, "respuestas_api"),
                                                 pedidos, usuarios)
    return views.customer_summary(usuarios, pedidos.unionByName(inserted))


# --- approximate aggregates ------------------------------------------------

def approx_monthly_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, estimated distinct orders and customers (within 5%)."""
    return approx.monthly_distinct(_t(spark, tables_dir, "pedidos"))


def approx_ticket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, estimated median and 90th percentile of order totals (within 1%)."""
    return approx.ticket_quantiles(_t(spark, tables_dir, "pedidos"))


def approx_category_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, estimated distinct customers with delivered orders (within 5%)."""
    return approx.category_buyers(*[_t(spark, tables_dir, n) for n in
                                    ("pedidos", "detalle_pedido", "productos", "categorias")])


# --- streaming ---------------------------------------------------------------

def stream_landed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed responses into a stored copy of pedidos until caught
    up; the orders the stream inserted."""
    root = fresh_dir(spark, "flujo-pedidos")
    stored = _stored_copy(spark, tables_dir, "pedidos")
    query = landed_orders_stream.merge_landed_orders_stream(
        stream_sources.table_stream(spark, tables_dir, "respuestas_api"),
        _t(spark, tables_dir, "usuarios"), stored, f"{root}/progreso", f"{root}/fallos")
    query.awaitTermination()
    return landed_orders_stream.stream_inserted_orders(stored)


def stream_mine_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream calls until caught up; the first-call fields per user."""
    root = fresh_dir(spark, "flujo-llamadas")
    mine_calls_stream.first_call_mining_stream(
        stream_sources.table_stream(spark, tables_dir, "llamadas"),
        f"{root}/registro", f"{root}/progreso").awaitTermination()
    return mine_calls_stream.current_first_call_fields(spark, f"{root}/registro")


def stream_monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream orders until caught up; the monthly report."""
    root = fresh_dir(spark, "flujo-mensual")
    monthly_orders_stream.monthly_orders_stream(
        stream_sources.table_stream(spark, tables_dir, "pedidos"),
        _t(spark, tables_dir, "detalle_pedido"), f"{root}/parciales",
        f"{root}/progreso").awaitTermination()
    return monthly_orders_stream.current_monthly_orders(spark, f"{root}/parciales")


# --- nightly refresh ---------------------------------------------------------

def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly refresh into new stored tables; a summary of each step."""
    raw = {n: _t(spark, tables_dir, n) for n in RAW_TABLES}
    return refresh.refresh_all(spark, raw, fresh_dir(spark, "tienda")).summary


def insert_ignore_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed order lines into a stored copy of detalle_pedido; the
    inserted rows."""
    stored = _stored_copy(spark, tables_dir, "detalle_pedido")
    inserted = merge.insert_ignore_landed_lines(
        _t(spark, tables_dir, "respuestas_api"), stored.read("detalle_pedido"),
        _t(spark, tables_dir, "pedidos"), _t(spark, tables_dir, "productos")).checkpoint()
    stored.append("detalle_pedido", inserted, "recibidos")
    return inserted


def merge_landed_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the shop tables, merge all landed users, orders and lines, and account for each record."""
    return merge.merge_landed_all(_t(spark, tables_dir, "respuestas_api"), _loaded(spark, tables_dir))


def stage_counts_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that came, were turned away and were stored per table, by a load and a merge after it."""
    tables = _loaded(spark, tables_dir)
    merge.merge_landed_all(_t(spark, tables_dir, "respuestas_api"), tables)
    return ledger.batch_counts(tables)


def stale_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders, after a load and a merge, that the shop has since sent with other values."""
    responses, tables = _t(spark, tables_dir, "respuestas_api"), _loaded(spark, tables_dir)
    merge.merge_landed_all(responses, tables)
    return merge.stale_orders(responses, tables.read("pedidos"))


def load_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five tables into new stored tables; rows quarantined per
    table and broken rule."""
    root = fresh_dir(spark, "tienda")
    load.load_all(spark, _shop_tables(spark, tables_dir), root)
    return load.quarantine_summary(spark, f"{root}/cuarentena")


def load_all_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load in the mode that stops at invalid rows, setting them aside until a run completes."""
    return load.load_all_strict(spark, _shop_tables(spark, tables_dir), fresh_dir(spark, "tienda"))


def store_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the shop tables, store the three reports lastingly and sum up what was stored."""
    stored = _loaded(spark, tables_dir)
    found = views.reports(*[stored.read(n) for n in (
        "pedidos", "detalle_pedido", "productos", "categorias", "usuarios")])
    return reports.store_reports(spark, found, f"{stored.root}/reportes")


# --- data quality across tables ----------------------------------------------

def order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose subtotal disagrees with the sum of their lines."""
    return integrity.order_reconciliation(_t(spark, tables_dir, "pedidos"),
                                          _t(spark, tables_dir, "detalle_pedido"))


def mining_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often values mined from first calls agree with known profile values."""
    return repair.mining_agreement(_t(spark, tables_dir, "usuarios"), _t(spark, tables_dir, "llamadas"))


def customers_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, orders and spend per person, whose accounts share e-mails."""
    return persons.customers_by_person(_t(spark, tables_dir, "usuarios"), _t(spark, tables_dir, "pedidos"))
