"""End-to-end jobs. Each public function taking ``(spark, root)`` reads the landed tables under
``root`` and returns a DataFrame; builders taking DataFrames do the work and compose."""
