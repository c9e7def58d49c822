"""Load the package's Java helpers and UDFs. They are compiled on first use by Janino, which ships with Spark."""

import re
import threading
import weakref
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from fieldfuse.runtime import create_code_archive

_lock = threading.RLock()
_loaders = weakref.WeakKeyDictionary()
_registered = weakref.WeakKeyDictionary()


def create_java_object(spark: SparkSession, class_name: str):
    """Instantiate a class from a Java source file in this package and distribute its bytecode to the executors."""
    sc = spark.sparkContext
    source_name = class_name.partition("$")[0]
    with _lock:
        loaders = _loaders.setdefault(sc, {})
        if source_name not in loaders:
            compiler = sc._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(
                resources.files(__package__).joinpath(f"{source_name}.java").read_text()
            )
            bytecodes = compiler.getBytecodes().items()
            class_files = {
                f"{name.replace('.', '/')}.class": bytes(code)
                for name, code in bytecodes
            }
            sc._jsc.addJar(create_code_archive("jar", class_files))
            loaders[source_name] = compiler.getClassLoader()
        return loaders[source_name].loadClass(f"fieldfuse.{class_name}").newInstance()


def register_java_udf(
    spark: SparkSession, name: str, factory: Callable[[], object], return_ddl: str
) -> Callable[..., Column]:
    """Register the Java UDF created by `factory` as `name`, once per session, and return a column function for it."""
    with _lock:
        registered_names = _registered.setdefault(spark, set())
        if name not in registered_names:
            return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_ddl
            )
            spark._jsparkSession.udf().register(name, factory(), return_type)
            registered_names.add(name)
    return lambda *columns: call_function(name, *columns)


def create_file_helper(spark: SparkSession, class_name: str):
    """Instantiate a file I/O class with `create_java_object` and pass it the session's Hadoop configuration."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return create_java_object(spark, class_name).using(
        spark._jvm.org.apache.spark.util.SerializableConfiguration(hadoop_conf)
    )


def register_file_udf(
    spark: SparkSession, class_name: str, return_ddl: str
) -> Callable[..., Column]:
    """Register a file I/O class as a UDF. Query plans show `Files$ReadFile` as `fieldfuse_read_file`."""
    name = "fieldfuse" + re.sub("(?=[A-Z])", "_", class_name.partition("$")[2]).lower()
    return register_java_udf(
        spark, name, lambda: create_file_helper(spark, class_name), return_ddl
    )
