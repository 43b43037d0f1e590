"""The catalog and movies pipelines and the dashboard analyses, as DataFrame plans."""
