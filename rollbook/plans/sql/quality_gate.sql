${students/gate_report students=legacy_clean courses=legacy_courses jobs=legacy_jobs}
