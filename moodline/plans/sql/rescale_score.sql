SELECT post_id, (compound + 1) / 2 AS sentiment FROM {project_compound}
