"""Clean, validate, publish and analyze student records on Apache Spark."""
