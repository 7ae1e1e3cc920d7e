${plans/student_history}
