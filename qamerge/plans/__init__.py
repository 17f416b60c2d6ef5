"""The jobs: migration, validation, profiling and analytics over site exports."""
