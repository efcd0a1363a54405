"""Composed jobs. Each public function takes ``(spark, root, ...)`` -- ``root`` is the folder
holding the delivered tables -- and returns a DataFrame."""
