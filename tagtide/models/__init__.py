"""Small models that use Spark for both full-dataset training and inference."""
