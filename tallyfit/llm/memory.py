"""Release unused memory to the operating system, which allocators do not do automatically."""

import logging
import threading

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_heap_shrink_lock = threading.Lock()


def release_memory() -> None:
    """Release unused Arrow pool memory. Python workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def release_session_memory(spark: SparkSession) -> None:
    """Release unused memory held by the driver's Python process and JVM.

    After a few hundred stages, the JVM's heap and native allocator each retain a few hundred free megabytes that
    count against the container memory limit. Operations that the JVM does not support are skipped.
    """
    release_memory()
    for release in (_shrink_heap, _trim_native_heap):
        try:
            release(spark)
        except (Py4JJavaError, PySparkException) as exc:
            logging.getLogger(__name__).debug(
                "The JVM cannot return its free memory: %s", exc
            )


def _shrink_heap(spark: SparkSession) -> None:
    """Run one GC with ``MaxHeapFreeRatio`` lowered to ``MinHeapFreeRatio``; a normal GC retains up to 70% free heap."""
    lang = spark._jvm.java.lang
    interface = "com.sun.management.HotSpotDiagnosticMXBean"
    diagnostic_bean = lang.management.ManagementFactory.getPlatformMXBean(
        lang.Class.forName(interface)
    )
    with _heap_shrink_lock:
        min_free_ratio, max_free_ratio = (
            _invoke_mbean(
                spark, diagnostic_bean, interface, "getVMOption", name
            ).getValue()
            for name in ("MinHeapFreeRatio", "MaxHeapFreeRatio")
        )
        _invoke_mbean(
            spark,
            diagnostic_bean,
            interface,
            "setVMOption",
            "MaxHeapFreeRatio",
            min_free_ratio,
        )
        try:
            lang.System.gc()
        finally:
            _invoke_mbean(
                spark,
                diagnostic_bean,
                interface,
                "setVMOption",
                "MaxHeapFreeRatio",
                max_free_ratio,
            )


def _trim_native_heap(spark: SparkSession) -> None:
    server = spark._jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    bean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    _invoke_mbean(
        spark,
        server,
        "javax.management.MBeanServer",
        "invoke",
        bean_name,
        "systemTrimNativeHeap",
        None,
        None,
    )


def _invoke_mbean(
    spark: SparkSession,
    bean: JavaObject,
    interface: str,
    method_name: str,
    *args: object
) -> JavaObject:
    """Invoke an MBean method through its interface, because the implementation classes are not exported."""
    lang = spark._jvm.java.lang
    java_args = spark.sparkContext._gateway.new_array(lang.Object, len(args))
    for i, arg in enumerate(args):
        java_args[i] = arg
    methods = lang.Class.forName(interface).getMethods()
    return next(method for method in methods if method.getName() == method_name).invoke(
        bean, java_args
    )
