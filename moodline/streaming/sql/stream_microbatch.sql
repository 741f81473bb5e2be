SELECT * FROM {resume_rolling_average}
