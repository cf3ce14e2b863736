"""MLlib classifiers that learn the fraud label from transaction fields and score new rows."""
