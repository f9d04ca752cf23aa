"""Table specifications of the shop's five stored tables.

A spec holds what the stored table promises: its Spark schema, primary key,
unique keys, NOT NULL columns, text length limits, range checks and column
defaults. Loading, constraint checks and orphan audits are all driven from it.
Table and column names are Spanish because the shop's data uses them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    # rule suffix -> predicate that is true when the value is out of range
    ranges: dict[str, object] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # column -> parent table it references
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def out_of_range(self, column: str) -> Column:
        return self.ranges[column](F.col(column))


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CATEGORIAS = TableSpec(
    name="categorias",
    schema=_struct(("categoria_id", T.LongType()), ("nombre", T.StringType()),
                   ("descripcion", T.StringType()), ("activa", T.BooleanType())),
    primary_key="categoria_id",
    unique=("nombre",),
    not_null=("nombre", "activa"),
    max_length={"nombre": 100, "descripcion": 100},
    defaults={"activa": True},
)

PRODUCTOS = TableSpec(
    name="productos",
    schema=_struct(("producto_id", T.LongType()), ("nombre", T.StringType()),
                   ("categoria_id", T.LongType()), ("proveedor_id", T.LongType()),
                   ("precio", MONEY), ("costo", MONEY),
                   ("descripcion", T.StringType()), ("activo", T.BooleanType())),
    primary_key="producto_id",
    not_null=("nombre", "categoria_id", "proveedor_id", "precio", "costo", "activo"),
    max_length={"nombre": 150, "descripcion": 100},
    ranges={"precio": lambda c: c < 0, "costo": lambda c: c < 0},
    defaults={"activo": True},
    parents={"categoria_id": "categorias"},
)

USUARIOS = TableSpec(
    name="usuarios",
    schema=_struct(("usuario_id", T.LongType()), ("nombre", T.StringType()),
                   ("apellido", T.StringType()), ("email", T.StringType()),
                   ("telefono", T.StringType()), ("fecha_registro", T.DateType()),
                   ("pais", T.StringType()), ("ciudad", T.StringType()),
                   ("edad", T.IntegerType()), ("genero", T.StringType()),
                   ("estado_cuenta", T.StringType())),
    primary_key="usuario_id",
    unique=("email",),
    not_null=("nombre", "apellido", "email", "fecha_registro", "estado_cuenta"),
    max_length={"nombre": 100, "apellido": 100, "email": 150, "telefono": 20,
                "pais": 60, "ciudad": 100, "genero": 20, "estado_cuenta": 20},
    ranges={"edad": lambda c: (c < 0) | (c > 120)},
    defaults={"estado_cuenta": "Activo"},
)

PEDIDOS = TableSpec(
    name="pedidos",
    schema=_struct(("pedido_id", T.LongType()), ("usuario_id", T.LongType()),
                   ("fecha_pedido", T.DateType()), ("estado", T.StringType()),
                   ("subtotal", MONEY), ("descuento", MONEY),
                   ("costo_envio", MONEY), ("total", MONEY),
                   ("direccion_envio_id", T.LongType()), ("sucursal_id", T.LongType()),
                   ("cupon_id", T.LongType()), ("notas", T.StringType())),
    primary_key="pedido_id",
    not_null=("usuario_id", "fecha_pedido", "estado", "subtotal", "descuento",
              "costo_envio", "total"),
    max_length={"estado": 50},
    defaults={"descuento": 0, "costo_envio": 0},
    parents={"usuario_id": "usuarios"},
)

DETALLE_PEDIDO = TableSpec(
    name="detalle_pedido",
    schema=_struct(("detalle_id", T.LongType()), ("pedido_id", T.LongType()),
                   ("producto_id", T.LongType()), ("cantidad", T.IntegerType()),
                   ("precio_unitario", MONEY), ("descuento_porcentaje", PERCENT),
                   ("subtotal", MONEY)),
    primary_key="detalle_id",
    not_null=("pedido_id", "producto_id", "cantidad", "precio_unitario",
              "descuento_porcentaje", "subtotal"),
    ranges={"cantidad": lambda c: c <= 0, "precio_unitario": lambda c: c < 0},
    defaults={"descuento_porcentaje": 0},
    parents={"pedido_id": "pedidos", "producto_id": "productos"},
)

#: Stored tables in load order: every parent comes before its children.
STORED = (CATEGORIAS, PRODUCTOS, USUARIOS, PEDIDOS, DETALLE_PEDIDO)
SPECS = {s.name: s for s in STORED}

#: The seven profile fields of a user that call mining can repair.
PROFILE_FIELDS = ("nombre", "apellido", "email", "telefono", "ciudad", "edad", "genero")

LLAMADAS_SCHEMA = _struct(("llamada_id", T.LongType()), ("usuario_id", T.LongType()),
                          ("call_pos", T.IntegerType()), ("transcripcion", T.StringType()))

RESPUESTAS_SCHEMA = _struct(("respuesta_id", T.LongType()), ("recurso", T.StringType()),
                            ("usuario_id", T.LongType()), ("pedido_id", T.LongType()),
                            ("recibido_en", T.TimestampType()), ("estado_http", T.IntegerType()),
                            ("cuerpo", T.StringType()), ("error", T.StringType()))

#: Schema of every raw input table, keyed by its name.
RAW_SCHEMAS = {**{s.name: s.schema for s in STORED},
               "llamadas": LLAMADAS_SCHEMA, "respuestas_api": RESPUESTAS_SCHEMA}
