concat_ws(',',
    if(uuid IS NULL, 'uuid', NULL),
    if(name IS NULL, 'name', NULL),
    if(dob IS NULL, 'dob,birth_year', NULL),
    if(sex IS NULL, 'sex', NULL),
    if(email_address IS NULL, 'email_address', NULL),
    if(street IS NULL, 'street,city,state,zipcode', NULL),
    if(job_id IS NULL, 'job_id', NULL),
    if(num_course_taken IS NULL, 'num_course_taken', NULL),
    if(current_career_path_id IS NULL, 'current_career_path_id', NULL),
    if(time_spent_hrs IS NULL, 'time_spent_hrs', NULL))
