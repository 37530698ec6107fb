"""Column expressions that use only Spark built-ins. Arguments are columns or column names."""

from pyspark.sql import Column

ColumnOrName = Column | str
