"""Compile and call Java UDFs shipped as source. Uses Spark's bundled Janino compiler, so no JDK is needed."""

from __future__ import annotations

import tempfile
import threading
import zipfile
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

_PACKAGE = "shelfcast.kernels"
_registration_lock = threading.Lock()


def call_java_udf(
    spark: SparkSession, class_name: str, return_type: str, *args: Column
) -> Column:
    """Call the UDF in `kernels/<class_name>.java`, registering it on first use in a session."""
    name = f"shelfcast_{class_name.lower()}"
    with _registration_lock:
        if not spark.catalog.functionExists(name):
            _add_classes(spark, class_name)
            _register_udf(spark, name, class_name, return_type)
    return call_function(name, *args)


def _register_udf(
    spark: SparkSession, name: str, class_name: str, return_type: str
) -> None:
    """Register the UDF directly, since `registerJavaFunction` needs generic signatures that Janino doesn't emit."""
    java_session = spark._jsparkSession
    udf = (
        java_session.artifactManager()
        .classloader()
        .loadClass(f"{_PACKAGE}.{class_name}")
        .newInstance()
    )
    java_session.udf().register(
        name, udf, spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type)
    )


def _add_classes(spark: SparkSession, class_name: str) -> None:
    """Compile the UDF into a JAR artifact. The session keeps its own copy and distributes it to executors as needed."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        files(_PACKAGE).joinpath(f"{class_name}.java").read_text(encoding="utf-8")
    )
    with tempfile.TemporaryDirectory(prefix="shelfcast-classes-") as temp_dir:
        jar_path = f"{temp_dir}/shelfcast-{class_name}.jar"
        with zipfile.ZipFile(jar_path, "w") as jar:
            for name, bytecode in sorted(compiler.getBytecodes().items()):
                # Use a fixed timestamp, since executors reject JARs with the same name but different contents.
                jar.writestr(
                    zipfile.ZipInfo(f"{name.replace('.', '/')}.class"), bytecode
                )
        spark._jsparkSession.addArtifact(jar_path)
