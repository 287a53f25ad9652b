"""Processing steps implemented in Java that run on Spark executors.

They use JVM and Spark features that SQL functions do not expose: image codecs, a strict JSON
parser, paginated directory listings, and jobs lightweight enough to run once per tree level. The
sources are in this package and are compiled once per application by the JDK that runs Spark.
"""

from __future__ import annotations

import threading
import weakref
from importlib.resources import files

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from sorthouse.session import publish_archive

_steps_cache: weakref.WeakKeyDictionary[SparkContext, JavaObject] = (
    weakref.WeakKeyDictionary()
)
_steps_lock = threading.Lock()


def get_java_steps(spark: SparkSession) -> JavaObject:
    """Return the application's ``Steps`` instance, shipping its JAR to executors on first use."""
    sc = spark.sparkContext
    with _steps_lock:
        if sc not in _steps_cache:
            jar_uri = publish_archive(spark, _compile(sc), "jar")
            sc._jsc.addJar(jar_uri)
            java_net = sc._jvm.java.net
            urls = sc._gateway.new_array(java_net.URL, 1)
            urls[0] = java_net.URI(jar_uri).toURL()
            loader = java_net.URLClassLoader(urls, sc._jsc.getClass().getClassLoader())
            _steps_cache[sc] = loader.loadClass(f"{__name__}.Steps").newInstance()
        return _steps_cache[sc]


def _compile(sc: SparkContext) -> bytes:
    compiler = sc._jvm.javax.tools.ToolProvider.getSystemJavaCompiler()
    if compiler is None:
        raise RuntimeError(
            "This job must be submitted with a JDK; a JRE has no Java compiler."
        )
    java_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".java")
    )
    sources = {file.name: file.read_text() for file in java_files}

    janino = sc._jvm.org.codehaus.janino.SimpleCompiler()
    janino.cook(sources.pop("JarBuilder.java"))
    builder = janino.getClassLoader().loadClass(f"{__name__}.JarBuilder").newInstance()
    for name, source in sources.items():
        builder.add(name, source)
    return bytes(builder.build(compiler))
